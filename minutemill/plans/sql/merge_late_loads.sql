SELECT phn, shn, date_trunc('minute', event_time) AS window_start, sum(ttms)::BIGINT AS ttms_sum,
       count(*) AS ttms_count, sum(ttms) / count(*) AS value_double,
       count(DISTINCT CASE WHEN arrived_at < TIMESTAMPTZ '2024-02-28 23:45:00+00' THEN 1
                           WHEN arrived_at < TIMESTAMPTZ '2024-03-01 23:45:00+00' THEN 2
                           ELSE 3 END)::INT AS loads
FROM edge_requests WHERE phn IS NOT NULL AND shn IS NOT NULL AND ttms IS NOT NULL GROUP BY ALL
