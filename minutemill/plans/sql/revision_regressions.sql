SELECT seq, measurement, pssc, crc, phn, shn, window_start, value_long,
       lag(seq) OVER point AS previous_seq, lag(value_long) OVER point AS previous_value,
       max(value_long) OVER (point ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           >= previous_value AS recovered
FROM metric_changelog WHERE measurement IN ('count_pssc', 'count_crc') AND value_long IS NOT NULL
WINDOW point AS (PARTITION BY measurement, pssc, crc, phn, shn, window_start ORDER BY seq)
QUALIFY value_long < previous_value
