WITH lines AS (
    SELECT *, CASE WHEN contains(line, '[ey') THEN '    ********<mask>**********'
                   WHEN starts_with(line, 'ey') THEN '********<mask>**********'
                   ELSE line END AS masked
    FROM job_log_lines
)
SELECT work_order_code, string_agg(masked, chr(10) ORDER BY line_no) AS log_content, job_status,
       application_id, run_id, phase, count(*) FILTER (masked <> line) AS changed_lines
FROM job_log LEFT JOIN lines USING (work_order_code)
GROUP BY work_order_code, job_status, application_id, run_id, phase
