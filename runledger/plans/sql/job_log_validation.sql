SELECT * FROM (
    SELECT work_order_code, unnest([
        CASE WHEN job_status IS NULL OR job_status < 0 OR job_status > 7 THEN 'bad_status' END,
        CASE WHEN phase = 0 THEN 'left_running' END,
        CASE WHEN phase = 1 AND job_status IN (0, 1, 2, 3) THEN 'closed_early' END,
        CASE WHEN log_content IS NULL THEN 'no_content' END,
        CASE WHEN job_status = 4 AND application_id IS NULL THEN 'no_application' END,
        CASE WHEN starts_with(log_content, '作业导出成功，详情如下：') <> (job_status = 4)
             THEN 'banner' END]) AS fault, run_id
    FROM job_log)
WHERE fault IS NOT NULL
UNION
SELECT work_order_code, 'unmasked', run_id FROM job_log JOIN job_log_lines USING (work_order_code)
WHERE contains(line, '[ey') OR starts_with(line, 'ey')
