SELECT * FROM lookup_changelog
QUALIFY seq = max(seq) OVER (PARTITION BY lookup_name, lookup_key) AND lookup_value IS NOT NULL
