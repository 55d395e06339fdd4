SELECT * EXCLUDE (is_new)
FROM (SELECT *, 0 AS is_new FROM job_log UNION ALL SELECT *, 1 FROM export_job_audit)
QUALIFY row_number() OVER (
    PARTITION BY work_order_code ORDER BY run_id DESC, phase DESC, is_new DESC) = 1
