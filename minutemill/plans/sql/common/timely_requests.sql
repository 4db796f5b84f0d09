SELECT *, date_trunc('minute', event_time) AS minute_start FROM edge_requests
WHERE event_time BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 5 MINUTE
