-- with: rendered
SELECT doc_id,
       least(date_diff('minute', window_start, TIMESTAMPTZ '2024-03-06 23:50:00+00') // 60, 23)::INT
           AS chunk_id,
       line, measurement, window_start, value_long
FROM rendered
WHERE measurement IN ('count_pssc', 'sum_b')
  AND window_start BETWEEN '2024-03-05 23:50:00+00' AND '2024-03-06 23:50:00+00'
