-- with: routed
WITH counts AS (
    SELECT if(route = 'include', 'processed', 'dropped') AS meter,
           epoch_us(arrived_at) // 5000000 AS tick, count(*) AS messages
    FROM routed GROUP BY ALL
), ticks AS (
    SELECT meter, unnest(range(min(tick), (SELECT max(tick) + 1 FROM counts))) AS tick
    FROM counts GROUP BY meter
), echoes AS (
    SELECT meter, tick, messages, unnest(range(180)) AS age, 1 - exp(-5 / 60) AS a FROM counts
), rates AS (
    SELECT meter, tick + age AS tick, sum(a * pow(1 - a, age) * messages / 5) AS rate
    FROM echoes GROUP BY 1, 2
)
SELECT meter, make_timestamptz((tick + 1) * 5000000) AS reported_at,
       sum(messages) OVER (PARTITION BY meter ORDER BY tick)::BIGINT AS message_total,
       coalesce(rate, 0) AS rate_1m
FROM ticks LEFT JOIN counts USING (meter, tick) LEFT JOIN rates USING (meter, tick)
