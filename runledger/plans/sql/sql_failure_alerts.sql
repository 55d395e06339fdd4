SELECT run_id, work_order_code, count(DISTINCT line_no) AS marker_lines, min(line_no) AS line_no,
       arg_min(raw.logged_at, line_no) AS logged_at, arg_min(masked.line, line_no) AS line
FROM log_lines raw JOIN masked_shipped_lines masked USING (run_id, line_no)
LEFT JOIN request_intake USING (run_id)
WHERE contains(raw.line, 'java.sql.SQLException:')
GROUP BY run_id, work_order_code
