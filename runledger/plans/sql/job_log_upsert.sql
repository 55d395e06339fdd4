SELECT * EXCLUDE (is_write)
FROM (SELECT *, 0 AS is_write FROM job_log
      UNION ALL SELECT * EXCLUDE (written_at), 1 FROM job_log_writes)
QUALIFY row_number() OVER (
    PARTITION BY work_order_code ORDER BY run_id DESC, phase DESC, is_write DESC) = 1
