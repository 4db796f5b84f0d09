-- with: mappings
SELECT lookup_name, lookup_key, lookup_value, seq, written_at FROM mappings
