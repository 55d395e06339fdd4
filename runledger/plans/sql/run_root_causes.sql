SELECT run_id, count(*) AS exception_lines, max(line_no) AS root_line_no,
       arg_max(class_name, line_no) AS root_class, arg_max(masked.line, line_no) AS root_line,
       arg_max(class_name, line_no) FILTER (NOT starts_with(raw.line, 'Caused by: ')) AS outer_class
FROM exception_lines raw JOIN mask_secret_lines masked USING (run_id, line_no)
GROUP BY run_id
