-- with: declared_points, declared_pairs
WITH learned AS (
    SELECT lookup_name, lookup_key, arg_max(lookup_value, seq) AS lookup_value
    FROM declared_pairs GROUP BY ALL
), tables AS (
    SELECT lookup_name, key_field, value_field,
           map_from_entries(list((lookup_key, lookup_value))) AS entries
    FROM learned JOIN lookup_specs USING (lookup_name) GROUP BY ALL
), chains AS (
    SELECT metric_name AS measurement, list(tables ORDER BY position) AS chain
    FROM (SELECT metric_name, unnest(lookup_names) AS lookup_name,
                 generate_subscripts(lookup_names, 1) AS position FROM metric_specs)
    JOIN tables USING (lookup_name) GROUP BY ALL
), walked AS (
    SELECT measurement, series, list_reduce(
        [[{'name': step::VARCHAR, 'text': ''}] FOR step IN range(1, coalesce(len(chain), 0) + 1)],
        lambda so_far, unused, step: so_far || [
            {'name': chain[step].value_field, 'text': chain[step].entries[tag.text]}
            FOR tag IN so_far
            IF tag.name = chain[step].key_field AND chain[step].entries[tag.text] IS NOT NULL
               AND NOT list_contains([other.name FOR other IN so_far], chain[step].value_field)],
        tags) AS all_tags
    FROM (SELECT DISTINCT measurement, series, tags FROM declared_points)
    LEFT JOIN chains USING (measurement)
)
SELECT measurement, series, window_start,
       concat(measurement, array_to_string([',' || tag.name || '=' || tag.text FOR tag IN all_tags], ''))
           AS enriched_series,
       value_long, value_double
FROM declared_points JOIN walked USING (measurement, series)
