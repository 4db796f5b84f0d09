-- with: samples
WITH hosts AS (
    SELECT phn, arg_max(cachegroup, seq) AS cachegroup FROM log_events WHERE timely GROUP BY 1
), groups AS (
    SELECT cachegroup, arg_max(cdn, seq) AS cdn FROM log_events WHERE timely GROUP BY 1
), points AS (
    SELECT measurement, window_start, sum(amount)::BIGINT AS value_long,
           sum(amount) FILTER (arrived_at < '2024-03-05 23:45:00+00')::BIGINT AS compacted_value,
           list_zip([',pssc=', ',phn=', ',shn=', ',cachegroup=', ',cdn='],
                    [pssc, phn, shn, cachegroup, cdn]) AS tags
    FROM samples LEFT JOIN hosts USING (phn) LEFT JOIN groups USING (cachegroup)
    WHERE measurement IN ('count_pssc', 'sum_b') AND timely
    GROUP BY ALL
), spelled AS (
    SELECT *, [tag[1] || tag[2] FOR tag IN tags] AS plain,
           [tag[1] || regexp_replace(nullif(tag[2], ''), '[,= ]', '\\\0', 'g') FOR tag IN tags]
               AS escaped
    FROM points
)
SELECT sha1(concat(measurement, array_to_string(plain, ''), epoch_ms(window_start))) AS doc_id,
       concat(measurement, array_to_string(escaped, ''), ' value=', value_long, ' ',
              epoch_ns(window_start)) AS line,
       measurement, window_start, value_long, compacted_value
FROM spelled
