-- with: log_events
SELECT keys.seq, lookup_name, keys.text AS lookup_key, vals.text AS lookup_value
FROM lookup_specs
JOIN log_fields AS keys ON keys.key = key_field
JOIN log_fields AS vals ON vals.key = value_field AND vals.seq = keys.seq
WHERE keys.text IS NOT NULL AND vals.text IS NOT NULL AND keys.seq IN (SELECT seq FROM log_events)
