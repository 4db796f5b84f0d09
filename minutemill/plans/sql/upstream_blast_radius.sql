-- with: walks, live
WITH misses AS (
    SELECT phn, sum(value_long) AS misses FROM live
    WHERE measurement = 'count_crc' AND contains(crc, 'HIT') IS NOT TRUE GROUP BY ALL
)
SELECT reached AS phn, count(*) AS dependents, count(*) FILTER (hops = 1) AS direct_dependents,
       max(hops) AS max_hops, coalesce(sum(misses), 0)::BIGINT AS dependent_misses
FROM walks LEFT JOIN misses USING (phn) WHERE NOT again GROUP BY reached
