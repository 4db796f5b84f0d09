-- with: declared_samples
WITH counts AS (
    SELECT metric_name, true AS is_usable,
           count(window_start) FILTER (series IS NULL) AS missing_tag,
           count(series) FILTER (amount IS NULL) AS bad_measure,
           count(series) FILTER (amount IS NOT NULL) AS fed,
           count(DISTINCT series) FILTER (amount IS NOT NULL) AS series_count,
           count(DISTINCT window_start || series) FILTER (amount IS NOT NULL) AS points
    FROM usable_metrics LEFT JOIN declared_samples USING (metric_name) GROUP BY metric_name
), known AS (
    SELECT metric_name, count(*) AS known_lookups
    FROM (SELECT metric_name, unnest(lookup_names) AS lookup_name FROM metric_specs)
    JOIN lookup_specs USING (lookup_name) GROUP BY ALL
)
SELECT metric_name, coalesce(is_usable, false) AS usable,
       (coalesce(len(lookup_names), 0) - coalesce(known_lookups, 0))::INT AS unknown_lookups,
       missing_tag, bad_measure, fed, series_count, points
FROM metric_specs LEFT JOIN counts USING (metric_name) LEFT JOIN known USING (metric_name)
