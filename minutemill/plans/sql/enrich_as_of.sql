-- with: live
WITH points AS (
    SELECT phn, shn, window_start, sum(value_long)::BIGINT AS value_long
    FROM live WHERE measurement = 'sum_b' GROUP BY ALL
), grouped AS (
    SELECT *, (SELECT arg_max_null(lookup_value, seq) FROM lookup_changelog
               WHERE lookup_name = 'phn_to_cachegroup' AND lookup_key = phn
                 AND written_at < window_start + INTERVAL 1 MINUTE) AS cachegroup
    FROM points
)
SELECT phn, shn, window_start, cachegroup,
       (SELECT arg_max_null(lookup_value, seq) FROM lookup_changelog
        WHERE lookup_name = 'cachegroup_to_cdn' AND lookup_key = cachegroup
          AND written_at < window_start + INTERVAL 1 MINUTE) AS cdn,
       value_long
FROM grouped
