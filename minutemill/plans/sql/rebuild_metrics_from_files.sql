-- with: samples
WITH hosts AS (SELECT phn, arg_max(cachegroup, seq) AS cachegroup FROM log_events GROUP BY 1),
     groups AS (SELECT cachegroup, arg_max(cdn, seq) AS cdn FROM log_events GROUP BY 1)
SELECT measurement, pssc, crc, phn, shn, window_start, cachegroup, cdn,
       if(measurement = 'mean_ttms', NULL, sum(amount))::BIGINT AS value_long,
       if(measurement = 'mean_ttms', sum(amount) / count(*), NULL) AS value_double
FROM samples LEFT JOIN hosts USING (phn) LEFT JOIN groups USING (cachegroup)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
