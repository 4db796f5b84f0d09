-- The logs whose payload is a JSON object.
SELECT * FROM raw_logs
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
