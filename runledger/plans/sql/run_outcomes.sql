SELECT run_id, work_order_code, is_async,
       CASE WHEN NOT is_async AND job_status <> 3 THEN job_status = 4 END AS succeeded,
       CASE WHEN is_async THEN application_id END AS application_id
FROM run_status JOIN request_intake USING (run_id, work_order_code)
