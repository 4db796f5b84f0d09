SELECT measurement, pssc, crc, phn, shn, window_start,
       arg_max_null(value_long, seq) FILTER (written_at <= window_start + INTERVAL 10 MINUTE)
           AS exported_value,
       arg_max_null(value_long, seq) AS final_value, arg_max(written_at, seq) AS final_written_at
FROM metric_changelog WHERE measurement IN ('count_pssc', 'sum_b')
GROUP BY 1, 2, 3, 4, 5, 6 HAVING exported_value IS DISTINCT FROM final_value
