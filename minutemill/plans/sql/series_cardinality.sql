-- with: live
WITH points AS (
    SELECT measurement, [pssc, crc, phn, shn] AS series,
           date_trunc('hour', window_start) AS hour_start,
           window_start = min(window_start) OVER (PARTITION BY measurement, series) AS is_first
    FROM live
)
SELECT measurement, hour_start, count(*) AS points, count(DISTINCT series) AS active_series,
       count(*) FILTER (is_first) AS new_series,
       (sum(new_series) OVER (PARTITION BY measurement ORDER BY hour_start))::BIGINT AS series_so_far
FROM points GROUP BY 1, 2
