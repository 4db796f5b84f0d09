-- with: requests
WITH bad AS (
    SELECT shn, date_trunc('minute', event_time) AS start, count(*) AS total,
           count(*) FILTER (failed) AS failures, list(phn) FILTER (failed) AS failing_hosts
    FROM (SELECT *, regexp_full_match(pssc, '5\d\d') AS failed FROM requests)
    WHERE shn IS NOT NULL AND pssc IS NOT NULL
    GROUP BY ALL HAVING failures >= 3 AND failures * 5 >= total
), marked AS (
    SELECT *, start <= lag(start) OVER (PARTITION BY shn ORDER BY start) + INTERVAL 5 MINUTE AS goes_on
    FROM bad
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY shn ORDER BY start) AS incident FROM marked
)
SELECT shn, min(start) AS started_at, max(start) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS bad_minutes, sum(total)::BIGINT AS requests, sum(failures)::BIGINT AS errors,
       list_unique(flatten(list(failing_hosts)))::BIGINT AS hosts
FROM numbered GROUP BY shn, incident
