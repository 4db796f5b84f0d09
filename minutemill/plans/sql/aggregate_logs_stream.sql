-- with: samples
SELECT measurement, pssc, crc, phn, shn, window_start,
       if(measurement = 'mean_ttms', NULL, sum(amount))::BIGINT AS value_long,
       if(measurement = 'mean_ttms', sum(amount) / count(*), NULL) AS value_double
FROM samples WHERE timely GROUP BY 1, 2, 3, 4, 5, 6
