SELECT shn, coalesce(day, 'all') AS period, count(*) AS requests, count(DISTINCT chi) AS clients
FROM (SELECT *, strftime(event_time, '%Y-%m-%d') AS day FROM edge_requests)
WHERE shn IS NOT NULL AND chi IS NOT NULL GROUP BY shn, ROLLUP (day)
