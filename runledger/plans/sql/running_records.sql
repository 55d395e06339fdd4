SELECT DISTINCT work_order_code,
       if(contains(request_text, '[ey'), '    ********<mask>**********', '入参：' || request_text)
           || chr(10) || 'appId=null,The task is executing, please wait ....' AS log_content,
       3 AS job_status, NULL::VARCHAR AS application_id, run_id, 0 AS phase
FROM request_intake JOIN export_requests USING (run_id)
WHERE accepted
