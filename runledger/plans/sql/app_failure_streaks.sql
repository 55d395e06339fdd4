WITH closed AS (
    SELECT *, count(*) FILTER (job_status = 4) OVER app AS successes,
           lead(run_id) OVER app AS next_run_id, lead(closed_at) OVER app AS next_closed_at
    FROM run_status WHERE job_status <> 3 WINDOW app AS (PARTITION BY app_name ORDER BY run_id)
)
SELECT app_name, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS streak_runs,
       count(DISTINCT work_order_code) AS work_orders,
       first(submitted_at ORDER BY run_id) AS began_at,
       last(next_run_id ORDER BY run_id) AS recovered_run_id,
       last(next_closed_at ORDER BY run_id) AS recovered_at
FROM closed WHERE job_status > 4
GROUP BY app_name, successes HAVING count(*) >= 3
