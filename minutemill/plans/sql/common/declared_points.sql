-- with: declared_samples
SELECT metric_name AS measurement, series, window_start, lookup_names, any_value(tags) AS tags,
       CASE WHEN agg_action <> 'mean' THEN sum(amount)::BIGINT END AS value_long,
       CASE WHEN agg_action = 'mean' THEN sum(amount) / count(*) END AS value_double
FROM declared_samples WHERE series IS NOT NULL AND amount IS NOT NULL
GROUP BY metric_name, agg_action, series, window_start, lookup_names
