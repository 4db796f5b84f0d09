SELECT *, count(*) OVER (PARTITION BY measurement, pssc, crc, phn, shn, window_start) AS revisions,
       if(measurement = 'mean_ttms', value_double IS NULL, value_long IS NULL) AS removal
FROM metric_changelog
QUALIFY seq = max(seq) OVER (PARTITION BY measurement, pssc, crc, phn, shn, window_start)
