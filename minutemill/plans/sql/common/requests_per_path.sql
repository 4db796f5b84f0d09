SELECT split_part(url, '?', 1) AS url_path, count(*) AS requests
FROM edge_requests WHERE url IS NOT NULL GROUP BY ALL
