-- with: live
WITH aged AS (
    SELECT *, if(window_start < '2024-03-05 23:00:00+00', 'hour', 'minute') AS resolution
    FROM live WHERE measurement IN ('count_pssc', 'count_crc', 'sum_b')
)
SELECT measurement, pssc, crc, phn, shn, date_trunc(resolution, window_start) AS window_start,
       resolution, sum(value_long)::BIGINT AS value_long, count(*) AS points
FROM aged GROUP BY 1, 2, 3, 4, 5, 6, 7
