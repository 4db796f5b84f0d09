-- with: mappings
-- Every host that a host reaches through its parents, up to the first that it has seen before.
WITH RECURSIVE parents AS (
    SELECT lookup_key AS phn, lookup_value AS upstream FROM mappings
    WHERE lookup_name = 'phn_to_upstream'
), steps AS (
    SELECT phn, upstream, upstream AS reached, 1 AS hops, [phn] AS seen FROM parents
    UNION ALL
    SELECT steps.phn, steps.upstream, parents.upstream, hops + 1, list_append(seen, reached)
    FROM steps JOIN parents ON parents.phn = reached WHERE NOT list_contains(seen, reached)
)
SELECT *, list_contains(seen, reached) AS again FROM steps
