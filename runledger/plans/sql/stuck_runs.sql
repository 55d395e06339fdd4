SELECT run_id, work_order_code,
       CASE WHEN charset = 'undecodable' THEN 'undecodable_log'
            WHEN run_id NOT IN (SELECT run_id FROM state_events) THEN 'no_events'
            ELSE 'no_final_state' END AS reason,
       (SELECT last(state ORDER BY seq) FROM state_events WHERE run_id = run.run_id) AS last_state,
       greatest(submitted_at,
                (SELECT max(event_time) FROM state_events WHERE run_id = run.run_id),
                (SELECT max(modified_at) FROM log_files WHERE run_id = run.run_id),
                (SELECT max(logged_at) FROM log_lines WHERE run_id = run.run_id)) AS last_seen_at,
       run_id < (SELECT max(run_id) FROM request_intake WHERE work_order_code = run.work_order_code)
           AS superseded
FROM run_status run LEFT JOIN log_file_verdicts USING (run_id)
WHERE job_status = 3
  AND epoch_us(submitted_at)
          < (SELECT epoch_us(max(submitted_at)) FROM export_requests) - 21600000000
