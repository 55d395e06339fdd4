SELECT work_order_code, log_content, job_status, application_id FROM job_log
