WITH RECURSIVE failures AS (
    SELECT run.*, root_class, split_part(source, '.', 1) AS source_db, source
    FROM run_status run JOIN request_intake USING (run_id) LEFT JOIN run_root_causes USING (run_id)
    WHERE job_status > 4
), links AS (
    SELECT a.run_id AS one, b.run_id AS other FROM failures a JOIN failures b
      ON epoch_us(a.submitted_at) BETWEEN epoch_us(b.submitted_at) - 1800000000
                                      AND epoch_us(b.submitted_at) + 1800000000
    WHERE a.work_order_code = b.work_order_code
              AND a.work_order_code NOT IN (a.app_name, b.app_name)
       OR a.root_class = b.root_class AND a.source_db = b.source_db
              AND a.source IS NOT NULL AND b.source IS NOT NULL
), connected(run_id, member) AS (
    SELECT run_id, run_id FROM failures
    UNION SELECT run_id, other FROM connected JOIN links ON one = member
)
SELECT connected.run_id, min(member) AS incident_id, count(*) AS incident_runs,
       min(submitted_at) AS began_at
FROM connected JOIN failures ON failures.run_id = member GROUP BY connected.run_id
