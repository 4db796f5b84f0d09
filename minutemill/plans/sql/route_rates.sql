-- with: routed
WITH ticks AS (
    SELECT if(route = 'include', 'processed', 'dropped') AS meter,
           epoch_ms(time_bucket(INTERVAL 5 SECOND, arrived_at)) // 5000 AS tick, count(*) AS messages
    FROM routed GROUP BY ALL
), echoes AS (
    SELECT meter, tick, messages, unnest(range(180)) AS age, 1 - exp(-5 / 60) AS a FROM ticks
), rates AS (
    SELECT meter, tick + age AS tick, sum(a * pow(1 - a, age) * messages / 5) AS rate_1m
    FROM echoes GROUP BY 1, 2
)
SELECT meter, make_timestamptz(tick * 5000000) AS tick_start, messages, rate_1m
FROM ticks JOIN rates USING (meter, tick)
