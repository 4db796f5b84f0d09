-- with: live
SELECT measurement, pssc, crc, phn, shn, window_start, value_long FROM live
WHERE measurement = 'count_crc'
  AND window_start BETWEEN '2024-03-05 23:50:00+00' AND '2024-03-06 23:45:00+00'
