-- with: samples
SELECT measurement, pssc, phn, shn, window_start, sum(amount)::BIGINT AS value_long
FROM samples
WHERE timely AND (measurement = 'count_pssc'
                  OR measurement = 'sum_b' AND arrived_at >= TIMESTAMPTZ '2024-03-05 23:45:30+00')
GROUP BY ALL
