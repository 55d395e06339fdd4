WITH copies AS (
    SELECT 'export_requests' AS table_name, run_id, n
    FROM (SELECT *, count(*) AS n FROM export_requests GROUP BY ALL)
    UNION ALL SELECT 'launch_params', run_id, n
    FROM (SELECT *, count(*) AS n FROM launch_params GROUP BY ALL)
    UNION ALL SELECT 'state_events', run_id, n
    FROM (SELECT *, count(*) AS n FROM state_events GROUP BY ALL)
    UNION ALL SELECT 'launch_errors', run_id, n
    FROM (SELECT *, count(*) AS n FROM launch_errors GROUP BY ALL)
    UNION ALL SELECT 'log_files', run_id, n
    FROM (SELECT *, count(*) AS n FROM log_files GROUP BY ALL)
    UNION ALL SELECT 'log_lines', run_id, n
    FROM (SELECT *, count(*) AS n FROM log_lines GROUP BY ALL)
), requested AS (SELECT DISTINCT run_id, run_id AS requested_id FROM export_requests)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (requested_id IS NULL) AS unknown_runs,
       (SELECT count(*) FROM requested) - count(DISTINCT requested_id) AS absent_runs
FROM (SELECT unnest(['export_requests', 'launch_params', 'state_events', 'launch_errors',
                     'log_files', 'log_lines']) AS table_name)
LEFT JOIN copies USING (table_name) LEFT JOIN requested USING (run_id)
GROUP BY table_name
