WITH bodies AS (
    SELECT DISTINCT run_id, submitted_at, request_text,
           -- DuckDB tolerates trailing commas, NaN and Infinity, which JSON does not.
           coalesce(json_valid(request_text)
               AND regexp_matches(request_text, '^[ \t\r\n]*\{')
               AND NOT regexp_matches(regexp_replace(request_text, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                      '(?i),\s*[}\]]|nan|inf'), false) AS is_object
    FROM export_requests
), members AS (
    SELECT run_id, member.key AS name,
           arg_max({'type': member.type, 'text': member.value ->> '$'}, member.id) AS given
    FROM bodies, json_each(if(is_object, request_text, '{}')) AS member
    GROUP BY ALL
), fields AS (
    SELECT run_id, submitted_at, is_object,
           any_value(given) FILTER (name = 'appName') AS app,
           any_value(given) FILTER (name = 'jobBizId') AS code,
           any_value(given) FILTER (name = 'async') AS async,
           any_value(given.text) FILTER (name = 'source' AND given.type = 'VARCHAR') AS source,
           any_value(given.text) FILTER (name = 'sink' AND given.type = 'VARCHAR') AS sink,
           any_value(given.text) FILTER (name = 'requester' AND given.type = 'VARCHAR') AS requester
    FROM bodies LEFT JOIN members USING (run_id)
    GROUP BY ALL
), good AS (
    SELECT run_id,
           coalesce(nullif(app.text, ''), 'bd-spark-dap-job') AS app_name,
           if(regexp_matches(code.text, '[^\x09-\x0D\x1C-\x1F\pZ]|[\x{A0}\x{2007}\x{202F}]'),
              code.text, app_name) AS work_order_code,
           coalesce(async.text = 'true', false) AS is_async, source, sink, requester
    FROM fields
    WHERE is_object
      AND coalesce(app.type, '') NOT IN ('OBJECT', 'ARRAY')
      AND coalesce(code.type, '') NOT IN ('OBJECT', 'ARRAY')
      AND coalesce(async.type, 'NULL') IN ('NULL', 'BOOLEAN')
)
SELECT bodies.run_id, submitted_at, good.run_id IS NOT NULL AS accepted, good.* EXCLUDE (run_id)
FROM bodies LEFT JOIN good ON good.run_id = bodies.run_id
