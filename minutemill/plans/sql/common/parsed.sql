-- with: log_fields
-- Every log with its standard fields and its event time.
WITH wide AS (
    SELECT seq,
           max(text) FILTER (key = 'pssc') AS pssc,
           max(text) FILTER (key = 'crc') AS crc,
           max(text) FILTER (key = 'phn') AS phn,
           max(text) FILTER (key = 'shn') AS shn,
           max(text) FILTER (key = 'cachegroup') AS cachegroup,
           max(text) FILTER (key = 'cdn') AS cdn,
           max(measure) FILTER (key = 'b') AS b,
           max(measure) FILTER (key = 'ttms') AS ttms,
           max(measure) FILTER (key = 'cqtq') AS cqtq,
           max(text) FILTER (key = '@timestamp') AS iso,
           CASE WHEN bool_or(key = 'cqtq') THEN 'cqtq'
                WHEN bool_or(key = '@timestamp') THEN '@timestamp' END AS time_field
    FROM log_fields GROUP BY seq
), stated AS (
    SELECT *,
           CASE WHEN time_field = 'cqtq' THEN cqtq
                WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
                THEN epoch_ms(try_strptime(iso, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS millis
    FROM wide
)
SELECT *, seq IN (SELECT seq FROM objects) AS is_object,
       CASE WHEN millis BETWEEN 0 AND 253402300799999
            THEN make_timestamptz(millis * 1000) END AS event_time
FROM raw_logs LEFT JOIN stated USING (seq)
