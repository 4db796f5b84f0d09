-- with: live
WITH stored AS (
    SELECT struct_pack(measurement, pssc, crc, phn, shn, window_start) AS point, value_long, value_double
    FROM live
), indexed AS (
    SELECT struct_pack(measurement, pssc, crc, phn, shn, window_start) AS point, count(*) AS copies,
           any_value(value_long) AS doc_long, any_value(value_double) AS doc_double
    FROM search_documents GROUP BY 1
), compared AS (
    SELECT coalesce(stored.point, indexed.point) AS point,
           CASE WHEN copies IS NULL THEN 'missing' WHEN stored.point IS NULL THEN 'orphan'
                WHEN copies > 1 THEN 'doubled'
                WHEN (value_long = doc_long OR value_double = doc_double) IS NOT TRUE
                THEN 'outdated' END AS problem,
           coalesce(copies, 0) AS documents, value_long, value_double
    FROM stored FULL JOIN indexed ON stored.point IS NOT DISTINCT FROM indexed.point
)
SELECT point.*, problem, documents, value_long, value_double FROM compared WHERE problem IS NOT NULL
