SELECT sha1(concat(measurement, ',pssc=' || pssc, ',crc=' || crc, ',phn=', phn, ',shn=', shn,
                   epoch_ms(window_start))) AS stable_id,
       doc_id AS former_id, cachegroup, cdn, value_long, value_double,
       first_value(note IGNORE NULLS) OVER point AS note, count(*) OVER point AS copies
FROM search_documents
WINDOW point AS (PARTITION BY measurement, pssc, crc, phn, shn, window_start
                 ORDER BY indexed_at DESC, doc_id DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER point = 1
