WITH entries(run_id, kind_no, kind, entry_time, item_no, text) AS (
    SELECT run_id, 0, 'request', submitted_at, 0, redacted_text
    FROM request_password_redaction JOIN export_requests USING (run_id)
    UNION SELECT run_id, 1, 'state', event_time, seq, state FROM state_events
    UNION SELECT run_id, 2, 'log', coalesce(modified_at, logged_at), line_no, run_log_lines.line
    FROM run_log_lines LEFT JOIN log_files USING (run_id)
        LEFT JOIN log_lines USING (run_id, line_no)
    UNION SELECT run_id, 3, 'launch_error', failed_at, 0, message FROM launch_errors
)
SELECT work_order_code,
       row_number() OVER (PARTITION BY work_order_code
                          ORDER BY entry_time, run_id, kind_no, item_no) AS entry_no,
       run_id, kind, entry_time, item_no,
       CASE WHEN contains(text, '[ey') THEN '    ********<mask>**********'
            WHEN starts_with(text, 'ey') THEN '********<mask>**********' ELSE text END AS detail
FROM entries JOIN request_intake USING (run_id)
WHERE accepted
