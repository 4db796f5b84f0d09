-- with: log_fields
WITH wanted(key, needle) AS (
    VALUES ('type', 'custom_ats_2'), ('cachegroup', 'us-ga-atlanta'), ('tags', 'include')
), found AS (
    SELECT seq, list(key) AS keys
    FROM log_fields JOIN wanted USING (key)
    WHERE CASE type WHEN 'VARCHAR' THEN key <> 'tags' AND contains(text, needle)
                    WHEN 'ARRAY' THEN list_contains(value ->> '$[*]', needle) END
    GROUP BY seq
)
SELECT raw_logs.*,
       CASE WHEN list_has_all(keys, ['type', 'cachegroup']) THEN 'include' ELSE 'exclude' END AS route,
       route = 'include' OR coalesce(list_contains(keys, 'tags'), false) AS forwarded
FROM raw_logs LEFT JOIN found USING (seq)
