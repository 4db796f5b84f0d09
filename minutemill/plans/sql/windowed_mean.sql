SELECT phn, shn, date_trunc('minute', event_time) AS window_start,
       sum(ttms) / count(*) AS value_double
FROM edge_requests WHERE phn IS NOT NULL AND shn IS NOT NULL AND ttms IS NOT NULL GROUP BY ALL
