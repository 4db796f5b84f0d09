-- with: stored_lines
WITH pairs AS (
    SELECT seq, unnest(regexp_extract_all(line_head, ',([\w-]+=(?:\\*[^,= \\]|\\+[,= ])+)', 1)) AS pair
    FROM stored_lines
), tags AS (
    SELECT seq, split_part(pair, '=', 1) AS name,
           regexp_replace(pair[len(name) + 2:], '\\([,= ])', '\1', 'g') AS text
    FROM pairs
)
SELECT seq, measurement,
       max(text) FILTER (name = 'pssc') AS pssc, max(text) FILTER (name = 'crc') AS crc,
       max(text) FILTER (name = 'phn') AS phn, max(text) FILTER (name = 'shn') AS shn,
       max(text) FILTER (name = 'cachegroup') AS cachegroup, max(text) FILTER (name = 'cdn') AS cdn,
       time_ns, number::DOUBLE AS point_value
FROM stored_lines LEFT JOIN tags USING (seq) GROUP BY ALL
