-- with: rendered
WITH merged AS (
    SELECT doc_id, old.note, old.doc_id IS NOT NULL AS was_stored, new.doc_id IS NOT NULL AS was_sent,
           {'measurement': coalesce(new.measurement, old.measurement),
            'pssc': coalesce(new.pssc, old.pssc), 'crc': coalesce(new.crc, old.crc),
            'phn': coalesce(new.phn, old.phn), 'shn': coalesce(new.shn, old.shn),
            'window_start': coalesce(new.window_start, old.window_start),
            'cachegroup': coalesce(new.cachegroup, old.cachegroup), 'cdn': coalesce(new.cdn, old.cdn),
            'value_long': coalesce(new.value_long, old.value_long),
            'value_double': coalesce(new.value_double, old.value_double)} AS after,
           struct_pack(old.measurement, old.pssc, old.crc, old.phn, old.shn, old.window_start,
                       old.cachegroup, old.cdn, old.value_long, old.value_double) AS before
    FROM search_documents AS old FULL JOIN rendered AS new USING (doc_id)
)
SELECT doc_id, after.*, note,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN NOT was_sent THEN 'kept'
            WHEN after IS DISTINCT FROM before THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged
