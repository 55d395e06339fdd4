WITH echoes AS (
    SELECT run_id, line_no, try(decode(from_base64(line))) AS body
    FROM run_log_lines
    WHERE starts_with(line, 'ey') AND regexp_full_match(line,
        '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
), members AS (
    SELECT run_id, line_no, member.key AS name,
           arg_max(if(member.type = 'VARCHAR', member.value ->> '$', ''), member.id) AS text
    FROM echoes, json_each(if(json_valid(body), body, '{}')) AS member GROUP BY ALL
), accounts AS (
    SELECT run_id, max(text) FILTER (name = 'dbUrl') AS db_url,
           max(text) FILTER (name = 'dbUser') AS db_user
    FROM members WHERE text <> '' AND name IN ('dbUrl', 'dbUser', 'dbPassword')
    GROUP BY run_id, line_no HAVING count(*) = 3
)
SELECT db_url, db_user, count(*) AS echoes, count(DISTINCT run_id) AS runs,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM accounts GROUP BY ALL
