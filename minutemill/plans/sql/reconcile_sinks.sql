-- with: stored_lines
WITH documents AS (
    SELECT measurement, epoch_ns(window_start) AS time_ns, doc_id, value_long,
           concat(measurement, array_to_string(
               [tag[1] || regexp_replace(nullif(tag[2], ''), '[,= ]', '\\\0', 'g')
                FOR tag IN list_zip([',pssc=', ',crc=', ',phn=', ',shn=', ',cachegroup=', ',cdn='],
                                    [pssc, crc, phn, shn, cachegroup, cdn])], '')) AS line_head
    FROM search_documents
    QUALIFY row_number() OVER (PARTITION BY line_head, time_ns
                               ORDER BY indexed_at DESC, doc_id DESC) = 1
), entries AS (
    SELECT measurement, date_trunc('hour', make_timestamptz(time_ns // 1000)) AS hour_start,
           CASE WHEN doc_id IS NULL THEN 'lines' WHEN seq IS NULL THEN 'documents'
                WHEN try_cast(number AS DECIMAL(38, 18)) = value_long THEN 'agreeing'
                ELSE 'differing' END AS state
    FROM stored_lines FULL JOIN documents USING (measurement, line_head, time_ns)
)
SELECT measurement, hour_start, count(*) FILTER (state = 'agreeing') AS agreeing,
       count(*) FILTER (state = 'differing') AS differing,
       count(*) FILTER (state = 'lines') AS only_lines,
       count(*) FILTER (state = 'documents') AS only_documents
FROM entries WHERE measurement IN ('count_pssc', 'sum_b') GROUP BY ALL
