-- with: enriched
SELECT date_trunc('hour', window_start) AS hour_start,
       CASE grouping(cdn, cachegroup, phn) WHEN 0 THEN 'host' WHEN 1 THEN 'cachegroup'
                                           WHEN 3 THEN 'cdn' ELSE 'all' END AS tier,
       cdn, cachegroup, phn,
       sum(if(measurement = 'sum_b', value_long, 0))::BIGINT AS total_bytes,
       sum(if(measurement = 'count_pssc', value_long, 0))::BIGINT AS requests,
       count(DISTINCT phn) AS hosts
FROM enriched WHERE measurement IN ('sum_b', 'count_pssc')
GROUP BY hour_start, ROLLUP (cdn, cachegroup, phn)
