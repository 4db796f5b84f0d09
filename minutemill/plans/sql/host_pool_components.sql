WITH RECURSIVE links AS (
    SELECT DISTINCT lookup_key AS phn, lookup_value AS cachegroup FROM lookup_changelog
    WHERE lookup_name = 'phn_to_cachegroup' AND lookup_value IS NOT NULL
), reachable(cachegroup, other) AS (
    SELECT DISTINCT cachegroup, cachegroup FROM links
    UNION
    SELECT reachable.cachegroup, onward.cachegroup
    FROM reachable JOIN links ON links.cachegroup = other JOIN links AS onward USING (phn)
), pooled AS (
    SELECT phn, cachegroup, min(other) AS pool
    FROM links JOIN reachable USING (cachegroup) GROUP BY ALL
)
SELECT DISTINCT phn, pool, count(DISTINCT phn) OVER (PARTITION BY pool) AS pool_hosts,
       count(DISTINCT cachegroup) OVER (PARTITION BY pool) AS pool_groups,
       count(*) OVER (PARTITION BY phn) AS own_groups
FROM pooled
