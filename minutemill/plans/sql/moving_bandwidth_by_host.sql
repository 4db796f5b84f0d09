-- with: live
WITH minutes AS (
    SELECT phn, window_start, sum(value_long)::BIGINT AS bytes
    FROM live WHERE measurement = 'sum_b' GROUP BY ALL
)
SELECT own.phn, own.window_start AS minute_start, own.bytes AS total_bytes,
       (own.bytes - sum(if(recent.window_start = own.window_start - INTERVAL 1 MINUTE,
                           recent.bytes, 0)))::BIGINT AS change_bytes,
       sum(recent.bytes) * 8 / 600 AS moving_bps, count(*)::INT AS active_minutes
FROM minutes AS own JOIN minutes AS recent
  ON recent.phn = own.phn
 AND recent.window_start BETWEEN own.window_start - INTERVAL 9 MINUTE AND own.window_start
GROUP BY own.phn, own.window_start, own.bytes
