-- with: readings
SELECT hostname, date_trunc('minute', sampled_at) AS minute_start, count(*) AS readings,
       count(*) FILTER (total < previous) AS restarts,
       sum(CASE WHEN previous IS NULL THEN 0 WHEN total < previous THEN total
                ELSE total - previous END)::BIGINT AS messages,
       messages / 60 AS per_second
FROM readings GROUP BY 1, 2
