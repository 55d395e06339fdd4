WITH checked AS (
    SELECT run_id, seq, state, [
        CASE WHEN state_name = 'OTHER' THEN 'unknown_state' END,
        CASE WHEN seq <> lag(seq, 1, -1) OVER run + 1 THEN 'seq_gap' END,
        CASE WHEN bool_or(state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')) OVER earlier
             THEN 'after_final' END,
        CASE WHEN event_time < lag(event_time) OVER run THEN 'time_reversed' END,
        CASE WHEN application_id <> last_value(application_id IGNORE NULLS) OVER earlier
             THEN 'id_changed' END] AS faults
    FROM named_state_events
    WINDOW run AS (PARTITION BY run_id ORDER BY seq),
           earlier AS (PARTITION BY run_id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM (SELECT run_id, seq, unnest(faults) AS fault, state FROM checked)
WHERE fault IS NOT NULL
