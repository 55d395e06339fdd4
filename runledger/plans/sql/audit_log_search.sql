SELECT phrase, work_order_code, job_status, count(*) AS matching_lines,
       min(line_no) AS first_line_no, arg_min(line, line_no) AS first_line
FROM (SELECT *, unnest(['sqlexception', 'gave up', '权限', '<mask>**', 'db03.corp']) AS phrase
      FROM job_log JOIN job_log_lines USING (work_order_code))
WHERE contains(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), phrase)
GROUP BY ALL
