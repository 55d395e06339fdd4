SELECT w.work_order_code,
       CASE WHEN s.work_order_code IS NULL THEN 'insert'
            WHEN s.run_id > w.run_id OR s.run_id = w.run_id AND s.phase > w.phase THEN 'stale'
            WHEN s.log_content IS NOT DISTINCT FROM w.log_content
             AND s.job_status IS NOT DISTINCT FROM w.job_status
             AND s.application_id IS NOT DISTINCT FROM w.application_id THEN 'unchanged'
            ELSE 'update' END AS change_kind,
       s.job_status AS old_status, w.job_status AS new_status, w.run_id, w.phase
FROM latest_write_per_work_order w LEFT JOIN job_log s ON s.work_order_code = w.work_order_code
