-- with: log_events
WITH ticks AS (
    SELECT coalesce(nullif(shipper, ''), 'unknown') AS hostname,
           time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS sample_time,
           count(*) AS messages
    FROM log_events GROUP BY ALL
)
SELECT *, (sum(messages) OVER (PARTITION BY hostname ORDER BY sample_time))::BIGINT AS message_total,
       'messageCount,hostname=' || regexp_replace(hostname, '[,= ]', '\\\0', 'g')
           || ' value=' || message_total AS line
FROM ticks
