-- with: enriched
WITH weights AS (
    SELECT phn, shn, window_start, sum(value_long) AS weight
    FROM live WHERE measurement = 'count_pssc' GROUP BY ALL HAVING weight > 0
)
SELECT cachegroup, date_trunc('hour', window_start) AS hour_start, count(*) AS points,
       count(*) FILTER (weight IS NULL) AS unweighted_points,
       coalesce(sum(weight), 0)::BIGINT AS requests,
       sum(value_double * weight) / sum(weight) AS mean_ttms, max(value_double) AS worst_ttms
FROM enriched LEFT JOIN weights USING (phn, shn, window_start)
WHERE measurement = 'mean_ttms' AND isfinite(value_double) GROUP BY 1, 2
