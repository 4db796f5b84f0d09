SELECT pssc, phn, shn, date_trunc('minute', event_time) AS window_start, count(*) AS value_long
FROM edge_requests WHERE pssc IS NOT NULL AND phn IS NOT NULL AND shn IS NOT NULL GROUP BY ALL
