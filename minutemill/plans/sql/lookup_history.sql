WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_name, lookup_key ORDER BY seq)
            - row_number() OVER (PARTITION BY lookup_name, lookup_key, lookup_value ORDER BY seq)
              AS spell
    FROM lookup_changelog
)
SELECT lookup_name, lookup_key, min(seq) AS first_seq, lookup_value,
       arg_min(written_at, seq) AS valid_from,
       lead(valid_from) OVER (PARTITION BY lookup_name, lookup_key ORDER BY first_seq) AS valid_to,
       count(*) AS confirmations
FROM numbered GROUP BY lookup_name, lookup_key, lookup_value, spell
QUALIFY lookup_value IS NOT NULL
