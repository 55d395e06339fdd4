SELECT run_id, lag(line_no, 1, -1) OVER (PARTITION BY run_id ORDER BY line_no) + 1 AS first_missing,
       line_no - 1 AS last_missing, line_no - first_missing AS missing_lines,
       logged_at AS resumed_at
FROM (SELECT DISTINCT run_id, line_no, logged_at FROM log_lines WHERE line_no >= 0)
QUALIFY missing_lines > 0
