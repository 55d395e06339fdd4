SELECT run_id, run.application_id, state AS final_state, count(attempt_pos) AS attempts,
       CASE WHEN count(attempt_pos) = 0 THEN 'no_history'
            WHEN bool_and(coalesce(completed, false)) THEN if(state IS NULL, 'missed_end', 'agree')
            ELSE if(state IS NULL, 'agree', 'history_behind') END AS verdict
FROM (SELECT run_id, arg_max(application_id, seq) AS application_id
      FROM state_events GROUP BY 1) run
LEFT JOIN history_attempts USING (application_id)
LEFT JOIN final_states USING (run_id)
GROUP BY run_id, run.application_id, state
