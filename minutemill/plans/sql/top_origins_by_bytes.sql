-- with: enriched
WITH origins AS (
    SELECT cdn, window_start::DATE AS event_date, shn, sum(value_long)::BIGINT AS total_bytes
    FROM enriched WHERE measurement = 'sum_b' GROUP BY ALL
)
SELECT cdn, event_date, (row_number() OVER (network ORDER BY total_bytes DESC, shn))::INT AS place,
       shn, total_bytes, total_bytes / nullif(sum(total_bytes) OVER network, 0) AS share
FROM origins WINDOW network AS (PARTITION BY cdn, event_date) QUALIFY place <= 5
