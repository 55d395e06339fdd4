SELECT DISTINCT run_id, line_no,
       CASE WHEN contains(raw, '[ey') THEN '    ********<mask>**********'
            WHEN starts_with(raw, 'ey') THEN '********<mask>**********' ELSE raw END AS line,
       contains(raw, '[ey') OR starts_with(raw, 'ey') AS was_masked, logged_at
FROM (SELECT * EXCLUDE (line), coalesce(line, '') AS raw FROM log_lines)
