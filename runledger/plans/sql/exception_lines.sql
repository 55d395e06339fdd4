SELECT run_id, line_no, line,
       regexp_extract(line, '^(?:Caused by: )?([\w$]+(?:\.[\w$]+)+)(?::|\z)', 1) AS class_name
FROM run_log_lines
WHERE ends_with(class_name, 'Exception') OR ends_with(class_name, 'Error')
