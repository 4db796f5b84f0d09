-- with: requests
WITH buckets AS (
    SELECT cdn, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket, sum(b) AS bytes
    FROM requests WHERE cdn IS NOT NULL AND b >= 0 GROUP BY ALL
)
SELECT cdn, bucket::DATE AS event_date, count(*)::INT AS busy_buckets,
       sum(bytes)::BIGINT AS total_bytes,
       list_sort(list_resize(list(bytes), 288, 0))[274] * 8 / 300 AS p95_bps,
       max(bytes) * 8 / 300 AS peak_bps
FROM buckets GROUP BY 1, 2
