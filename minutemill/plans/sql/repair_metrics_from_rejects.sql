-- with: parsed
WITH timed AS (
    SELECT *, epoch_us(arrived_at) AS arrival,
           NOT coalesce(event_time BETWEEN arrived_at - INTERVAL 24 HOUR
                                       AND arrived_at + INTERVAL 5 MINUTE, false) AS quarantined,
           [epoch_us(event_time)::HUGEINT, cqtq::HUGEINT * 1000000, cqtq] AS readings
    FROM parsed
), fitted AS (
    SELECT *, [reading FOR reading IN readings
               IF reading BETWEEN arrival - 604800000000 AND arrival + 300000000][1] AS micros
    FROM timed
)
SELECT measurement, fed.pssc, fed.crc, phn, shn,
       date_trunc('minute', make_timestamptz(micros::BIGINT)) AS window_start,
       count(*) FILTER (quarantined) AS recovered,
       if(measurement = 'mean_ttms', NULL, sum(amount))::BIGINT AS value_long,
       if(measurement = 'mean_ttms', sum(amount) / count(*), NULL) AS value_double
FROM fitted, LATERAL (
    VALUES ('count_pssc', pssc, NULL, CASE WHEN pssc IS NOT NULL THEN 1 END),
           ('count_crc', NULL, crc, CASE WHEN crc IS NOT NULL THEN 1 END),
           ('sum_b', NULL, NULL, b),
           ('mean_ttms', NULL, NULL, ttms)
) AS fed(measurement, pssc, crc, amount)
WHERE micros IS NOT NULL AND phn IS NOT NULL AND shn IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING recovered > 0
