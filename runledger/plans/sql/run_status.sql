WITH facts AS (
    SELECT *, coalesce(has_marker, run_id IN (
                  SELECT run_id FROM log_lines WHERE contains(line, 'java.sql.SQLException:')
              )) AS sql_failed
    FROM request_intake
    LEFT JOIN final_states USING (run_id)
    LEFT JOIN log_file_verdicts USING (run_id)
    LEFT JOIN (SELECT DISTINCT run_id, failed_at FROM launch_errors) USING (run_id)
    WHERE accepted
)
SELECT run_id, submitted_at, app_name, work_order_code, state AS final_state, sql_failed,
       CASE WHEN charset = 'undecodable' THEN 3 WHEN failed_at IS NOT NULL THEN 5
            WHEN state IS NULL THEN 3 WHEN sql_failed THEN 5 ELSE state_code END AS job_status,
       CASE WHEN job_status <> 3 AND failed_at IS NULL THEN application_id END AS application_id,
       CASE WHEN job_status <> 3 THEN coalesce(failed_at, event_time) END AS closed_at
FROM facts
