WITH accepted AS (
    SELECT *, date_trunc('minute', event_time) AS window_start FROM edge_requests
    WHERE shn IS NOT NULL AND event_time BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at
)
SELECT shn, window_start, count(*) AS requests, sum(coalesce(b, 0))::BIGINT AS total_bytes
FROM accepted WHERE window_start + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM accepted)
GROUP BY ALL
