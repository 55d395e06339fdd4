SELECT run_id, requester, source, sink, job_status, closed_at, reported
FROM run_status JOIN request_intake USING (run_id)
LEFT JOIN (
    SELECT run_id, arg_max(digits, line_no)::BIGINT AS reported
    FROM (SELECT *, regexp_extract(line, 'Exported ([0-9]{1,12}) rows to ', 1) AS digits
          FROM run_log_lines)
    WHERE digits <> '' GROUP BY run_id) USING (run_id)
