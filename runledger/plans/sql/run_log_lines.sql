WITH files AS (
    SELECT run_id,
           string_split(regexp_replace(regexp_replace(log_text, '\r\n?', chr(10), 'g'), '\n\z', ''),
                        chr(10)) AS lines
    FROM log_file_decode WHERE log_text <> ''
)
SELECT run_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
UNION ALL
SELECT DISTINCT run_id, line_no, coalesce(line, '')
FROM log_lines ANTI JOIN log_files USING (run_id)
