-- with: routed
WITH labels AS (
    SELECT seq, value ->> '$[*]' AS labels FROM log_fields
    WHERE key = 'tags' AND type = 'ARRAY' AND list_distinct(json_type(value, '$[*]')) = ['VARCHAR']
)
SELECT seq, route, list_append(coalesce(labels, []), route) AS tags
FROM routed LEFT JOIN labels USING (seq)
