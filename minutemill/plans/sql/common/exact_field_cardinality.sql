-- with: log_events
SELECT key AS field_name, count(*) AS occurrences, count(DISTINCT text) AS distinct_values
FROM log_fields WHERE text IS NOT NULL AND seq IN (SELECT seq FROM log_events) GROUP BY key
