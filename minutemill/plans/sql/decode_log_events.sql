-- with: log_events
SELECT seq, event_time, time_field, pssc, crc, phn, shn, cachegroup, cdn, b, ttms FROM log_events
