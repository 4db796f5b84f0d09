-- with: live
WITH means AS (
    SELECT *, window_start < '2024-03-06 00:00:00+00' AS trains
    FROM live WHERE measurement = 'mean_ttms' AND isfinite(value_double)
), baselines AS (
    SELECT phn, median(value_double) AS baseline, 1.4826::DOUBLE * mad(value_double) AS spread
    FROM means WHERE trains GROUP BY phn HAVING count(*) >= 5
)
SELECT seq, phn, shn, window_start, value_double, baseline, spread,
       (value_double - baseline) / nullif(spread, 0) AS score,
       coalesce(abs(score) > 3.5, false) AS anomalous
FROM means LEFT JOIN baselines USING (phn) WHERE NOT trains
