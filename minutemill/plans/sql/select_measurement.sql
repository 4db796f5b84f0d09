-- with: live
SELECT phn, shn, window_start, value_double FROM live WHERE measurement = 'mean_ttms'
