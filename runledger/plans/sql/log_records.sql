WITH parsed AS (
    SELECT *, regexp_extract(line,
        '(?s)^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^ :]+): (.*)',
        ['time', 'level', 'logger', 'rest']) AS head,
        coalesce(head['time'] <> '', false) AS is_header
    FROM mask_secret_lines
)
SELECT run_id, min(line_no) AS line_no,
       to_timestamp(epoch(try_strptime('20' || any_value(head.time) FILTER (is_header),
                                       '%Y/%m/%d %H:%M:%S'))) AS record_time,
       any_value(head.level) FILTER (is_header) AS log_level,
       any_value(head.logger) FILTER (is_header) AS logger,
       string_agg(if(is_header, head.rest, line), chr(10) ORDER BY line_no) AS message,
       count(*) AS line_count
FROM (SELECT *, sum(is_header::INT) OVER (PARTITION BY run_id ORDER BY line_no) AS record_no
      FROM parsed)
GROUP BY run_id, record_no
