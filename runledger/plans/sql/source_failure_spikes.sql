WITH daily AS (
    SELECT split_part(source, '.', 1) AS source_db,
           make_timestamp(epoch_us(submitted_at))::DATE AS run_day,
           count(*) AS closed_runs, count(*) FILTER (job_status > 4) AS unsuccessful_runs
    FROM run_status JOIN request_intake USING (run_id, submitted_at)
    WHERE job_status <> 3 AND source IS NOT NULL GROUP BY ALL
)
SELECT today.*, today.unsuccessful_runs / today.closed_runs AS failure_rate,
       sum(past.unsuccessful_runs) / sum(past.closed_runs) AS baseline_rate,
       coalesce(today.unsuccessful_runs >= 3 AND today.unsuccessful_runs * sum(past.closed_runs)
                    > 2 * sum(past.unsuccessful_runs) * today.closed_runs, false) AS is_spike
FROM daily today LEFT JOIN daily past
  ON past.source_db = today.source_db AND today.run_day - past.run_day BETWEEN 1 AND 7
GROUP BY today.source_db, today.run_day, today.closed_runs, today.unsuccessful_runs
