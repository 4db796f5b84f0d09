SELECT * FROM metric_specs
WHERE (agg_action = 'count' OR agg_action IN ('sum', 'mean') AND action_field IS NOT NULL)
  AND len(tag_fields) = list_count(tag_fields)
