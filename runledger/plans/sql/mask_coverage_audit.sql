SELECT run_id, line_no, if(mask_rule = 'none', 'leak', 'needless') AS finding,
       len(regexp_extract_all(raw.line, 'eyJ[A-Za-z0-9+/]{13,}'))::INT AS tokens
FROM run_log_lines raw JOIN mask_secret_lines USING (run_id, line_no)
WHERE (tokens > 0) = (mask_rule = 'none')
