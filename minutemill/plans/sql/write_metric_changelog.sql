WITH ticks AS (
    SELECT phn, shn, date_trunc('minute', event_time) AS window_start, sum(b) AS added,
           time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS published_at
    FROM edge_requests WHERE phn IS NOT NULL AND shn IS NOT NULL AND b IS NOT NULL GROUP BY ALL
)
SELECT phn, shn, window_start, (row_number() OVER point)::INT AS revision, published_at,
       (sum(added) OVER point)::BIGINT AS value_long
FROM ticks WINDOW point AS (PARTITION BY phn, shn, window_start ORDER BY published_at)
