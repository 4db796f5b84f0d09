-- with: last_revisions
SELECT * REPLACE (if(measurement = 'mean_ttms', NULL, value_long) AS value_long,
                  if(measurement = 'mean_ttms', value_double, NULL) AS value_double)
FROM last_revisions WHERE NOT removal
