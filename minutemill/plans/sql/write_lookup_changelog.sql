-- with: log_events
SELECT 'phn_to_cachegroup' AS lookup_name, seq, phn AS lookup_key, cachegroup AS lookup_value
FROM log_events WHERE phn IS NOT NULL AND cachegroup IS NOT NULL
UNION ALL
SELECT 'cachegroup_to_cdn', seq, cachegroup, cdn
FROM log_events WHERE cachegroup IS NOT NULL AND cdn IS NOT NULL
