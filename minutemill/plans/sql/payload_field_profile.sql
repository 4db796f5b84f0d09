-- with: log_fields
WITH days AS (
    SELECT seq, arrived_at::DATE AS arrival_date, count(*) OVER (PARTITION BY arrival_date) AS total
    FROM objects
)
SELECT arrival_date, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(*) / any_value(total) AS share
FROM log_fields JOIN days USING (seq) GROUP BY ALL
