-- with: rendered, stored_lines
WITH sent AS (
    SELECT line_head, time_ns, arg_max(line, seq) AS new_line
    FROM rendered WHERE measurement IN ('count_pssc', 'sum_b') GROUP BY ALL
)
SELECT line_head, time_ns, coalesce(new_line, line_text) AS line,
       CASE WHEN line_text IS NULL THEN 'inserted' WHEN new_line IS NULL THEN 'kept'
            WHEN new_line = line_text THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored_lines FULL JOIN sent USING (line_head, time_ns)
