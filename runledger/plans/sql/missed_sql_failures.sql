SELECT run_id, work_order_code, count(*) AS sql_lines, min(line_no) AS line_no,
       arg_min(class_name, line_no) AS exception_class, shown_in_audit
FROM (SELECT *, run_id = max(run_id) OVER (PARTITION BY work_order_code) AS shown_in_audit
      FROM run_status)
JOIN exception_lines USING (run_id)
WHERE job_status = 4 AND starts_with(class_name, 'java.sql.')
GROUP BY run_id, work_order_code, shown_in_audit
