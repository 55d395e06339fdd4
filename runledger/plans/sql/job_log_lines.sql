SELECT work_order_code, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(log_content, chr(10)) AS lines FROM job_log)
