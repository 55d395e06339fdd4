SELECT work_order_code, count(*) AS runs, count(*) FILTER (job_status > 4) AS unsuccessful_runs,
       min(place) FILTER (job_status = 4) AS runs_to_success,
       epoch_us(arg_min(closed_at, place) FILTER (job_status = 4))
           - epoch_us(arg_min(submitted_at, place)) AS time_to_success_us,
       arg_max(job_status, place) AS latest_status,
       bool_or(job_status = 4) AND latest_status <> 4 AS success_overwritten
FROM (SELECT *, row_number() OVER (PARTITION BY work_order_code ORDER BY run_id) AS place
      FROM run_status)
GROUP BY work_order_code
