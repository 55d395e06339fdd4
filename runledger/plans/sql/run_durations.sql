SELECT run_id, any_value(ending.state) AS final_state,
       arg_min(e.event_time, e.seq) FILTER (e.state = 'SUBMITTED') AS queued_at,
       arg_min(e.event_time, e.seq) FILTER (e.state = 'RUNNING') AS started_at,
       any_value(ending.event_time) AS ended_at,
       epoch_us(started_at) - epoch_us(queued_at) AS queue_us,
       epoch_us(ended_at) - epoch_us(started_at) AS run_us
FROM state_events e LEFT JOIN final_states ending USING (run_id)
WHERE ending.seq IS NULL OR e.seq <= ending.seq
GROUP BY run_id
