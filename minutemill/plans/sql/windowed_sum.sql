SELECT phn, shn, date_trunc('minute', event_time) AS window_start, sum(b)::BIGINT AS value_long
FROM edge_requests WHERE phn IS NOT NULL AND shn IS NOT NULL AND b IS NOT NULL GROUP BY ALL
