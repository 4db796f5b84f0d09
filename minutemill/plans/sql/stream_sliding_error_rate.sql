-- with: timely_requests
WITH windows AS (
    SELECT cdn, pssc, minute_start - to_minutes(unnest(range(5))) AS window_start
    FROM timely_requests WHERE cdn IS NOT NULL AND pssc IS NOT NULL
)
SELECT cdn, window_start, count(*) AS requests,
       count(*) FILTER (regexp_full_match(pssc, '5\d\d')) AS errors, errors / requests AS error_rate,
       errors >= 5 AND errors * 20 >= requests AS alert
FROM windows GROUP BY 1, 2
