-- with: last_revisions
SELECT seq, written_at, measurement, pssc, crc, phn, shn, window_start, value_long, value_double
FROM last_revisions
WHERE NOT removal OR written_at >= TIMESTAMPTZ '2024-03-06 22:00:00+00'
