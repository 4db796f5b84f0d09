-- with: enriched
SELECT *,
       concat(measurement, ',pssc=' || pssc, ',crc=' || crc, ',phn=' || phn, ',shn=' || shn,
              ',cachegroup=' || cachegroup, ',cdn=' || cdn) AS series,
       sha1(series || epoch_ms(window_start)) AS doc_id,
       concat(measurement,
              ',pssc=' || regexp_replace(nullif(pssc, ''), '[,= ]', '\\\0', 'g'),
              ',crc=' || regexp_replace(nullif(crc, ''), '[,= ]', '\\\0', 'g'),
              ',phn=' || regexp_replace(nullif(phn, ''), '[,= ]', '\\\0', 'g'),
              ',shn=' || regexp_replace(nullif(shn, ''), '[,= ]', '\\\0', 'g'),
              ',cachegroup=' || regexp_replace(nullif(cachegroup, ''), '[,= ]', '\\\0', 'g'),
              ',cdn=' || regexp_replace(nullif(cdn, ''), '[,= ]', '\\\0', 'g')) AS line_head,
       epoch_ns(window_start) AS time_ns,
       concat(line_head, ' value=', value_long, value_double, ' ', time_ns) AS line
FROM enriched
