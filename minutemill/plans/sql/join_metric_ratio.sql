-- with: live
WITH bytes AS (
    SELECT phn, shn, window_start, sum(value_long)::BIGINT AS total_bytes
    FROM live WHERE measurement = 'sum_b' GROUP BY ALL
), counts AS (
    SELECT phn, shn, window_start, sum(value_long)::BIGINT AS requests
    FROM live WHERE measurement = 'count_pssc' GROUP BY ALL
)
SELECT *, total_bytes / nullif(requests, 0) AS bytes_per_request
FROM bytes LEFT JOIN counts USING (phn, shn, window_start)
