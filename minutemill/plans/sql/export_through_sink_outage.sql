WITH ticks AS (
    SELECT number, TIMESTAMPTZ '2024-03-06 23:00:00+00' + to_minutes(number) AS tick
    FROM range(40, 56) AS numbers(number)
), seen_pairs AS (
    SELECT tick, lookup_name, lookup_key, arg_max_null(lookup_value, seq) AS lookup_value
    FROM ticks JOIN lookup_changelog ON written_at <= tick GROUP BY ALL
), seen_points AS (
    SELECT number, tick, measurement, pssc, crc, phn, shn, window_start, max(seq) AS seq,
           arg_max_null(value_long, seq) AS value_long
    FROM ticks JOIN metric_changelog
      ON written_at <= tick AND window_start BETWEEN tick - INTERVAL 10 MINUTE AND tick
    WHERE measurement IN ('count_pssc', 'sum_b') GROUP BY ALL
), tagged AS (
    SELECT points.*,
           list_zip([',pssc=', ',crc=', ',phn=', ',shn=', ',cachegroup=', ',cdn='],
                    [pssc, crc, phn, shn, hosts.lookup_value, groups.lookup_value]) AS tags
    FROM seen_points AS points
    LEFT JOIN seen_pairs AS hosts ON hosts.tick = points.tick
     AND hosts.lookup_name = 'phn_to_cachegroup' AND hosts.lookup_key = phn
    LEFT JOIN seen_pairs AS groups ON groups.tick = points.tick
     AND groups.lookup_name = 'cachegroup_to_cdn' AND groups.lookup_key = hosts.lookup_value
    WHERE value_long IS NOT NULL
), spelled AS (
    SELECT *, array_to_string([tag[1] || tag[2] FOR tag IN tags], '') AS plain,
           array_to_string([tag[1] || regexp_replace(nullif(tag[2], ''), '[,= ]', '\\\0', 'g')
                            FOR tag IN tags], '') AS escaped
    FROM tagged
), accepted AS (
    SELECT 'documents' AS sink, sha1(concat(measurement, plain, epoch_ms(window_start))) AS entry, *
    FROM spelled WHERE number NOT BETWEEN 42 AND 53
    UNION ALL
    SELECT 'lines', concat(measurement, escaped), * FROM spelled WHERE number NOT BETWEEN 47 AND 49
)
SELECT sink, entry, window_start, last(value_long ORDER BY tick, seq) AS value_long
FROM accepted GROUP BY ALL
