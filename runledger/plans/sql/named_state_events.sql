SELECT DISTINCT *,
       CASE WHEN state IN ('UNKNOWN', 'CONNECTED', 'SUBMITTED', 'RUNNING', 'FINISHED', 'FAILED',
                           'KILLED', 'LOST') THEN state ELSE 'OTHER' END AS state_name
FROM state_events
