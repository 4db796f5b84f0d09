-- with: live
SELECT measurement, pssc, crc, phn, shn, window_start, value_long, value_double, seq, revisions
FROM live
