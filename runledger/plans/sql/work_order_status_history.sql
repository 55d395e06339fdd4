SELECT work_order_code, row_number() OVER arrival AS version_no, run_id, phase, job_status,
       application_id, written_at AS valid_from, lead(written_at) OVER arrival AS valid_to
FROM (SELECT DISTINCT * FROM job_log_writes) w
WHERE NOT EXISTS (
    SELECT 1 FROM job_log_writes e
    WHERE e.work_order_code = w.work_order_code AND e.written_at < w.written_at
      AND (e.run_id > w.run_id OR e.run_id = w.run_id AND e.phase > w.phase))
WINDOW arrival AS (PARTITION BY work_order_code ORDER BY written_at, run_id, phase)
