SELECT DISTINCT run_id,
       regexp_replace(request_text, secret, '\1********<mask>**********', 'g') AS redacted_text,
       coalesce(len(regexp_extract_all(request_text, secret)), 0)::INT AS redactions
FROM (SELECT *, '(?s)("dbPassword"[ \t\r\n]*:[ \t\r\n]*")(?:[^"\\]|\\.?)*' AS secret
      FROM export_requests)
