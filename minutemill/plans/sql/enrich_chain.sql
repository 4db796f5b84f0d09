-- with: enriched
SELECT measurement, pssc, crc, phn, shn, window_start, cachegroup, cdn, value_long, value_double
FROM enriched
