SELECT ['day_app', 'day', 'app', 'all'][grouping(run_day, app_name) + 1] AS grain,
       run_day, app_name,
       count(*) AS runs, count(*) FILTER (job_status = 3) AS open_runs,
       count(*) FILTER (job_status = 4) AS finished, count(*) FILTER (job_status = 5) AS failed,
       count(*) FILTER (job_status = 6) AS killed, count(*) FILTER (job_status = 7) AS lost,
       count(*) FILTER (job_status = 5 AND final_state = 'FINISHED') AS hidden_failures,
       count(DISTINCT work_order_code) AS work_orders,
       avg((job_status = 4)::INT) FILTER (job_status <> 3) AS success_rate
FROM (SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS run_day FROM run_status)
GROUP BY CUBE (run_day, app_name)
