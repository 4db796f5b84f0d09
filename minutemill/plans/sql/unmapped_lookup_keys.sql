-- with: enriched
WITH misses AS (
    SELECT *, if(cachegroup IS NULL, 'phn_to_cachegroup', 'cachegroup_to_cdn') AS lookup_name,
           coalesce(cachegroup, phn) AS lookup_key
    FROM enriched WHERE cdn IS NULL
), known AS (
    SELECT DISTINCT lookup_name, lookup_key, 'removed' AS state FROM lookup_changelog
)
SELECT lookup_name, lookup_key, coalesce(state, 'never_seen') AS reason, count(*) AS points,
       min(window_start) AS first_window, max(window_start) AS last_window,
       sum(if(measurement = 'sum_b', value_long, 0))::BIGINT AS total_bytes
FROM misses LEFT JOIN known USING (lookup_name, lookup_key) GROUP BY ALL
