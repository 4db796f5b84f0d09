-- with: parsed
SELECT *, date_trunc('minute', event_time) AS window_start,
       event_time BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 5 MINUTE AS timely
FROM parsed WHERE event_time IS NOT NULL
