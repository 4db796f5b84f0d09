-- with: timely_requests
SELECT phn, shn, minute_start AS window_start, count(*) AS requests,
       count(*) FILTER (arrived_at >= minute_start + INTERVAL 1 MINUTE) AS late_requests,
       sum(coalesce(b, 0))::BIGINT AS total_bytes, max(arrived_at) AS last_arrival
FROM timely_requests WHERE phn IS NOT NULL AND shn IS NOT NULL GROUP BY ALL
