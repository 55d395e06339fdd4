SELECT work_order_code,
       if(phase = 0, regexp_replace(request, secret, '\1********<mask>**********', 'g') || notice,
          log_content) AS log_content,
       job_status, application_id, run_id, phase,
       if(phase = 0, coalesce(len(regexp_extract_all(request, secret)), 0), 0)::INT AS redactions
FROM (SELECT *, '(?s)("dbPassword"[ \t\r\n]*:[ \t\r\n]*")(?:[^"\\]|\\.?)*' AS secret,
             regexp_extract(log_content,
                 '\nappId=[^\n]*,The task is executing, please wait \.{4}\z') AS notice,
             left(log_content, length(log_content) - length(notice)) AS request
      FROM job_log)
