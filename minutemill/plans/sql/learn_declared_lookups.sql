-- with: declared_pairs
SELECT lookup_name, lookup_key, arg_max(lookup_value, seq) AS lookup_value, max(seq) AS seq,
       count(*) AS pairs, count(DISTINCT lookup_value) AS distinct_values
FROM declared_pairs GROUP BY 1, 2
