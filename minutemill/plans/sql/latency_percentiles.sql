-- with: requests
WITH groups AS (
    SELECT cachegroup, date_trunc('hour', event_time) AS hour_start, count(*) AS n,
           list(ttms ORDER BY ttms) AS times
    FROM requests WHERE ttms >= 0 GROUP BY ALL
)
SELECT cachegroup, hour_start, n AS requests, times[1] AS min_ttms,
       times[ceil(50 * n / 100)::INT] AS p50, times[ceil(95 * n / 100)::INT] AS p95,
       times[ceil(99 * n / 100)::INT] AS p99, times[n] AS max_ttms
FROM groups
