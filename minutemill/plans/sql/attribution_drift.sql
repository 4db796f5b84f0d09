-- with: requests
WITH placed AS (
    SELECT *, first(cachegroup) OVER (PARTITION BY phn ORDER BY arrived_at DESC, request_id DESC)
              AS latest_group
    FROM requests WHERE phn IS NOT NULL AND cachegroup IS NOT NULL
)
SELECT event_time::DATE AS event_date, cachegroup AS logged_group, latest_group,
       count(DISTINCT phn) AS hosts, count(*) AS requests, sum(coalesce(b, 0))::BIGINT AS total_bytes
FROM placed WHERE cachegroup <> latest_group GROUP BY ALL
