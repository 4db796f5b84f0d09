WITH signs AS (
    SELECT shipper, arrived_at AS last_seen, lead(arrived_at) OVER sender AS resumed_at,
           (sum(count(*)) OVER sender)::BIGINT AS message_total
    FROM raw_logs WHERE shipper IS NOT NULL GROUP BY shipper, arrived_at
    WINDOW sender AS (PARTITION BY shipper ORDER BY arrived_at)
)
SELECT * FROM signs
WHERE coalesce(resumed_at, (SELECT max(arrived_at) FROM raw_logs)) > last_seen + INTERVAL 30 MINUTE
