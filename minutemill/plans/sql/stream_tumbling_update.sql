-- with: log_events
SELECT cachegroup, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       sum(b)::BIGINT AS value_long
FROM log_events WHERE timely AND cachegroup IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
