SELECT run_id, charset,
       CASE charset WHEN 'UTF-8' THEN try(decode(coalesce(content, ''::BLOB)))
                    WHEN 'GBK' THEN decode_gbk(content) END AS log_text
FROM log_file_verdicts JOIN log_files USING (run_id)
