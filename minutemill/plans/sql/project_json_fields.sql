-- with: parsed
SELECT seq, pssc, crc, phn, shn, cachegroup, cdn FROM parsed WHERE is_object
