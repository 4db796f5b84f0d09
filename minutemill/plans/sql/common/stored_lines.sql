-- The last well-formed line of each head and time.
WITH split AS (
    SELECT seq, line_text, unnest(regexp_extract(
        line_text,
        '^([\w-]+(?:,[\w-]+=(?:\\*[^,= \\]|\\+[,= ])+)*) value='
            || '(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?) (\d+)$',
        ['line_head', 'number', 'nanos']))
    FROM series_lines
)
SELECT *, split_part(line_head, ',', 1) AS measurement, try_cast(nanos AS BIGINT) AS time_ns
FROM split WHERE time_ns IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY line_head, time_ns)
