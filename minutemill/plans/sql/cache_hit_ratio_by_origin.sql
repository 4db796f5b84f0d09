-- with: enriched
SELECT cdn, shn, date_trunc('hour', window_start) AS hour_start, sum(value_long)::BIGINT AS requests,
       sum(if(contains(crc, 'HIT'), value_long, 0))::BIGINT AS hits,
       hits / nullif(requests, 0) AS hit_ratio
FROM enriched WHERE measurement = 'count_crc' GROUP BY 1, 2, 3
