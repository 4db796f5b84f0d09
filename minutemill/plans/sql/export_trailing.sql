-- with: rendered
SELECT doc_id, line, measurement, window_start, cachegroup, cdn, value_long FROM rendered
WHERE measurement IN ('count_pssc', 'sum_b')
  AND window_start BETWEEN '2024-03-06 23:40:00+00' AND '2024-03-06 23:50:00+00'
