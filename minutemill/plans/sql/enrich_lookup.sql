-- with: enriched
SELECT pssc, phn, shn, window_start, cachegroup, value_long
FROM enriched WHERE measurement = 'count_pssc'
