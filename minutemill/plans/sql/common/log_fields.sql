-- with: objects
-- The last value of every top-level key, with its text and its measure.
SELECT *,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS BIGINT) END AS measure
FROM (
    SELECT seq, entry.key, entry.value, entry.type, entry.value ->> '$' AS text
    FROM objects, json_each(CASE WHEN json_valid(payload) THEN payload END) AS entry
    QUALIFY row_number() OVER (PARTITION BY seq, entry.key ORDER BY entry.id DESC) = 1
)
