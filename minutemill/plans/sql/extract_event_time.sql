-- with: parsed
SELECT seq, time_field, event_time FROM parsed
