-- with: log_events
SELECT shipper, arrived_at::DATE AS arrival_date, count(*) AS event_count,
       count(*) FILTER (resent) AS resends,
       coalesce(sum(b) FILTER (resent), 0)::BIGINT AS surplus_bytes
FROM (SELECT *, seq > min(seq) OVER (PARTITION BY payload) AS resent FROM log_events) GROUP BY ALL
