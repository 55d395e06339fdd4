SELECT DISTINCT run_id, seq, state,
       (list_position(['UNKNOWN', 'CONNECTED', 'SUBMITTED', 'RUNNING', 'FINISHED', 'FAILED',
                       'KILLED', 'LOST'], state) - 1)::INT AS state_code,
       coalesce(state_code >= 4, false) AS is_final, application_id, event_time
FROM state_events
