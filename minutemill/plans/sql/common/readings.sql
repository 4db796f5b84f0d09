SELECT hostname, sampled_at, max(message_total) AS total,
       lag(max(message_total)) OVER (PARTITION BY hostname ORDER BY sampled_at) AS previous
FROM counter_samples GROUP BY hostname, sampled_at
