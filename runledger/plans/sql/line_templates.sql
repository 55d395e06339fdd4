SELECT run_id, line_no, regexp_replace(line, '[^ \t]*[0-9][^ \t]*', '<*>', 'g') AS template
FROM mask_secret_lines
