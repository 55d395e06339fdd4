WITH signs AS (
    SELECT DISTINCT run_id, event_time,
           min(event_time) FILTER (state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST'))
               OVER (PARTITION BY run_id) AS ended_at
    FROM state_events
)
SELECT run_id, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY run_id ORDER BY event_time) AS heard_again_at
FROM signs WHERE ended_at IS NULL OR event_time <= ended_at
QUALIFY epoch_us(coalesce(heard_again_at, ended_at, (SELECT max(event_time) FROM state_events)))
            - epoch_us(event_time) > 1800000000
