-- with: log_events
SELECT seq, phn, cachegroup, lag(cachegroup) OVER host AS previous_group, event_time,
       max(event_time) OVER host > event_time AS out_of_date
FROM log_events WHERE phn IS NOT NULL AND cachegroup IS NOT NULL
WINDOW host AS (PARTITION BY phn ORDER BY seq)
QUALIFY cachegroup IS DISTINCT FROM previous_group
