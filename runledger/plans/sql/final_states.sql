SELECT run_id, seq, state,
       (list_position(['FINISHED', 'FAILED', 'KILLED', 'LOST'], state) + 3)::INT AS state_code,
       application_id, event_time
FROM state_events
WHERE state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
