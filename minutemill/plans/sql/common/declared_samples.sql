-- with: log_events, usable_metrics
-- Every event against every usable metric; series or amount is null if it does not feed it.
WITH maps AS (
    SELECT seq, map_from_entries(list((key, text))) AS texts,
           map_from_entries(list((key, measure))) AS measures
    FROM log_fields GROUP BY seq
), tagged AS (
    SELECT *, list_transform(tag_fields, lambda name: {'name': name, 'text': texts[name]}) AS tags
    FROM log_events JOIN maps USING (seq), usable_metrics
)
SELECT metric_name, agg_action, lookup_names, window_start, tags,
       list_reduce(list_transform(tags, lambda tag: ',' || tag.name || '=' || tag.text),
                   lambda done, part: done || part, metric_name) AS series,
       CASE WHEN agg_action = 'count' THEN 1 ELSE measures[action_field] END AS amount
FROM tagged
