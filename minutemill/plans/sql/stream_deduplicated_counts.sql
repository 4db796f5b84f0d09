-- with: log_events
SELECT pssc, phn, shn, window_start, count(DISTINCT payload) AS value_long FROM log_events
WHERE timely AND pssc IS NOT NULL AND phn IS NOT NULL AND shn IS NOT NULL GROUP BY ALL
