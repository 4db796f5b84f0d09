-- with: live
WITH observed AS (
    SELECT phn, shn, window_start, sum(value_long)::BIGINT AS bytes,
           date_diff('minute', window_start,
                     lead(window_start) OVER (PARTITION BY phn, shn ORDER BY window_start)) AS ahead
    FROM live WHERE measurement = 'sum_b' GROUP BY 1, 2, 3
)
SELECT phn, shn, window_start + to_minutes(step) AS window_start, step > 0 AS filled,
       if(step > 0, 0, bytes) AS value_long, bytes AS carried_value
FROM (SELECT *, unnest(range(if(ahead <= 61, ahead, 1))) AS step FROM observed)
