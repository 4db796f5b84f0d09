SELECT cdn, event_time::DATE AS event_date, list(ttms ORDER BY ttms) AS times
FROM edge_requests WHERE ttms >= 0 GROUP BY ALL
