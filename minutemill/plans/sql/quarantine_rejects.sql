-- with: log_events
SELECT seq, 'parse' AS stage, 'payload' AS check_name, 'not_object' AS reason, payload
FROM parsed WHERE NOT is_object
UNION ALL
SELECT seq, 'time', 'event_time', if(time_field IS NULL, 'missing_time', 'bad_time'), payload
FROM parsed WHERE is_object AND event_time IS NULL
UNION ALL
SELECT seq, checks.*, payload
FROM log_events, LATERAL (
    VALUES ('metric', 'count_pssc', CASE WHEN (pssc || phn || shn) IS NULL THEN 'missing_tag' END),
           ('metric', 'count_crc', CASE WHEN (crc || phn || shn) IS NULL THEN 'missing_tag' END),
           ('metric', 'sum_b', CASE WHEN (phn || shn) IS NULL THEN 'missing_tag'
                                    WHEN b IS NULL THEN 'bad_measure' END),
           ('metric', 'mean_ttms', CASE WHEN (phn || shn) IS NULL THEN 'missing_tag'
                                        WHEN ttms IS NULL THEN 'bad_measure' END),
           ('lookup', 'phn_to_cachegroup', CASE WHEN phn IS NULL THEN 'missing_key'
                                                WHEN cachegroup IS NULL THEN 'missing_value' END),
           ('lookup', 'cachegroup_to_cdn', CASE WHEN cachegroup IS NULL THEN 'missing_key'
                                                WHEN cdn IS NULL THEN 'missing_value' END)
) AS checks(stage, check_name, reason)
WHERE reason IS NOT NULL
