SELECT *, count(*) OVER (PARTITION BY work_order_code) - 1 AS superseded_writes
FROM (SELECT DISTINCT * FROM job_log_writes)
QUALIFY row_number() OVER (PARTITION BY work_order_code ORDER BY run_id DESC, phase DESC) = 1
