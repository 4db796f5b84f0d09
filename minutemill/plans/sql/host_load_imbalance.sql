-- with: enriched
WITH hosts AS (
    SELECT cachegroup, phn, date_trunc('hour', window_start) AS hour_start,
           sum(value_long)::BIGINT AS bytes
    FROM enriched WHERE measurement = 'sum_b' GROUP BY ALL
), members AS (
    SELECT lookup_value AS cachegroup, count(*) AS member_hosts
    FROM mappings WHERE lookup_name = 'phn_to_cachegroup' GROUP BY ALL
)
SELECT cachegroup, hour_start, member_hosts, count(*) AS active_hosts,
       sum(bytes)::BIGINT AS total_bytes, first(phn ORDER BY bytes DESC, phn) AS busiest_host,
       max(bytes) AS busiest_bytes,
       busiest_bytes / (nullif(total_bytes, 0) / member_hosts) AS imbalance
FROM hosts JOIN members USING (cachegroup) GROUP BY 1, 2, 3
