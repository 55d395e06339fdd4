-- DuckDB cannot decode GBK, but the bytes alone show whether a file is valid and has the marker.
WITH files AS (
    SELECT run_id, try(decode(coalesce(content, ''::BLOB))) AS utf8_text, hex(content) AS digits,
           '(?:[0-7].|(?:8[1-9A-F]|[9A-E].|F[0-9A-E])(?:[4-689A-E].|[7F][0-9A-E]))*' AS gbk
    FROM log_files
)
SELECT run_id,
       CASE WHEN utf8_text IS NOT NULL THEN 'UTF-8'
            WHEN regexp_full_match(digits, gbk) THEN 'GBK'
            ELSE 'undecodable' END AS charset,
       CASE charset WHEN 'UTF-8' THEN contains(utf8_text, 'java.sql.SQLException:')
                    WHEN 'GBK'
                        THEN regexp_matches(digits, '^' || gbk || hex('java.sql.SQLException:'))
                    ELSE false END AS has_marker
FROM files
