-- with: log_events
-- One row per event and standard metric that it feeds.
SELECT seq, arrived_at, event_time, window_start, timely, phn, shn, fed.*
FROM log_events, LATERAL (
    VALUES ('count_pssc', pssc, NULL, CASE WHEN pssc IS NOT NULL THEN 1 END),
           ('count_crc', NULL, crc, CASE WHEN crc IS NOT NULL THEN 1 END),
           ('sum_b', NULL, NULL, b),
           ('mean_ttms', NULL, NULL, ttms)
) AS fed(measurement, pssc, crc, amount)
WHERE phn IS NOT NULL AND shn IS NOT NULL AND amount IS NOT NULL
