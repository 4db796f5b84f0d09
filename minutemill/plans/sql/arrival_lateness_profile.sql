-- with: log_events
SELECT shipper, arrived_at::DATE AS arrival_date, count(*) AS event_count,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay BETWEEN 0 AND 60000) AS within_1m,
       count(*) FILTER (delay > 60000 AND delay <= 600000) AS within_10m,
       count(*) FILTER (delay > 600000 AND delay <= 86400000) AS within_24h,
       count(*) FILTER (delay > 86400000) AS beyond_24h,
       min(delay) AS min_delay_ms, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_us(arrived_at) // 1000 - millis AS delay FROM log_events) GROUP BY ALL
