SELECT run_id, near.line_no, min(abs(near.line_no::HUGEINT - marker.line_no))::INT AS distance,
       near.line
FROM mask_secret_lines near JOIN run_log_lines marker USING (run_id)
WHERE contains(marker.line, 'java.sql.SQLException:')
  AND abs(near.line_no::HUGEINT - marker.line_no) <= 3
GROUP BY ALL
