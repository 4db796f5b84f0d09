-- with: readings
SELECT hostname, sampled_at, total AS message_total,
       max(sampled_at) FILTER (total IS DISTINCT FROM previous)
           OVER (PARTITION BY hostname ORDER BY sampled_at) AS stuck_since
FROM readings QUALIFY total <> 0 AND total = previous
