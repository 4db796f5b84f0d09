-- with: declared_pairs
SELECT seq, lookup_name, lookup_key, lookup_value FROM declared_pairs
