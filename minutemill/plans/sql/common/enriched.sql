-- with: live, mappings
SELECT live.*, hosts.lookup_value AS cachegroup, groups.lookup_value AS cdn
FROM live
LEFT JOIN mappings AS hosts ON hosts.lookup_name = 'phn_to_cachegroup' AND hosts.lookup_key = phn
LEFT JOIN mappings AS groups
       ON groups.lookup_name = 'cachegroup_to_cdn' AND groups.lookup_key = hosts.lookup_value
