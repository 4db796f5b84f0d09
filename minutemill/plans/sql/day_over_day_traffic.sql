-- with: requests
WITH hours AS (
    SELECT shn, date_trunc('hour', event_time) AS hour_start, count(*) AS now
    FROM requests WHERE shn IS NOT NULL GROUP BY ALL
), history AS (
    SELECT shn, hour_start + INTERVAL 24 HOUR AS hour_start, now AS before FROM hours
)
SELECT shn, hour_start, coalesce(now, 0) AS requests, coalesce(before, 0) AS requests_day_before,
       (coalesce(now, 0) - before) / before AS relative_change
FROM hours FULL JOIN history USING (shn, hour_start)
WHERE hour_start <= (SELECT max(arrived_at) FROM edge_requests)
