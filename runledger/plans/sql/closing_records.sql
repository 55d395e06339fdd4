SELECT work_order_code,
       concat_ws(chr(10), CASE WHEN job_status = 4 THEN '作业导出成功，详情如下：' || chr(10) END, log)
           AS log_content,
       job_status, application_id, run_id, 1 AS phase
FROM run_status
LEFT JOIN (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS log
           FROM mask_secret_lines GROUP BY run_id) USING (run_id)
WHERE job_status <> 3
