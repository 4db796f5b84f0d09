-- with: log_events
WITH ticks AS (
    SELECT unnest(range(min(epoch_us(arrived_at)) // 10000000 + 1,
                        max(epoch_us(arrived_at)) // 10000000 + 7)) AS tick
    FROM raw_logs
), gains AS (
    SELECT epoch_us(arrived_at) // 10000000 + 1 AS tick, count(*) AS messages
    FROM log_events GROUP BY 1
), totals AS (
    SELECT make_timestamptz(tick * 10000000) AS sampled_at,
           coalesce(sum(messages) OVER (ORDER BY tick), 0)::BIGINT AS message_total
    FROM ticks LEFT JOIN gains USING (tick)
), spells AS (
    SELECT *, min(sampled_at) OVER (PARTITION BY message_total) AS since FROM totals
)
SELECT sampled_at, message_total, message_total > 0 AND since < sampled_at AS stalled,
       if(stalled, since, NULL) AS stuck_since,
       if(stalled, NULL, 'messageCount,hostname=aggregator value=' || message_total) AS line
FROM spells
