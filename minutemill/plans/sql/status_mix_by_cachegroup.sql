-- with: enriched
SELECT cachegroup, time_bucket(INTERVAL 5 MINUTE, window_start) AS bucket_start,
       sum(value_long)::BIGINT AS requests,
       sum(if(regexp_full_match(pssc, '2\d\d'), value_long, 0))::BIGINT AS status_2xx,
       sum(if(regexp_full_match(pssc, '3\d\d'), value_long, 0))::BIGINT AS status_3xx,
       sum(if(regexp_full_match(pssc, '4\d\d'), value_long, 0))::BIGINT AS status_4xx,
       sum(if(regexp_full_match(pssc, '5\d\d'), value_long, 0))::BIGINT AS status_5xx,
       sum(if(regexp_full_match(pssc, '[2-5]\d\d'), 0, value_long))::BIGINT AS status_other,
       status_5xx / nullif(requests, 0) AS error_rate
FROM enriched WHERE measurement = 'count_pssc' GROUP BY 1, 2
