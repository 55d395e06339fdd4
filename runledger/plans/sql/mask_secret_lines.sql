SELECT run_id, line_no,
       CASE mask_rule WHEN 'bracket' THEN '    ********<mask>**********'
                      WHEN 'prefix' THEN '********<mask>**********' ELSE line END AS line,
       mask_rule
FROM (SELECT *, CASE WHEN contains(line, '[ey') THEN 'bracket'
                     WHEN starts_with(line, 'ey') THEN 'prefix' ELSE 'none' END AS mask_rule
      FROM run_log_lines)
