-- with: enriched
SELECT cachegroup, window_start, cdn, sum(value_long)::BIGINT AS total_bytes,
       count(DISTINCT phn) AS hosts
FROM enriched WHERE measurement = 'sum_b' GROUP BY ALL
