WITH daily AS (
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS run_day,
           CASE WHEN run_id IN (SELECT run_id FROM launch_errors) THEN 'launch_error'
                ELSE coalesce(root_class, 'no_exception') END AS cause,
           count(*) AS runs, count(DISTINCT work_order_code) AS work_orders,
           min(run_id) AS example_run_id
    FROM run_status LEFT JOIN run_root_causes USING (run_id) WHERE job_status > 4 GROUP BY 1, 2
)
SELECT run_day,
       (row_number() OVER (PARTITION BY run_day ORDER BY runs DESC, cause))::INT AS cause_rank,
       cause, runs, work_orders, runs / sum(runs) OVER (PARTITION BY run_day) AS day_share,
       example_run_id
FROM daily QUALIFY cause_rank <= 3
