SELECT run.run_id, work_order_code, count(*) AS rivals,
       last(rival.run_id ORDER BY rival.closed_at, rival.run_id) AS rival_run_id,
       max(rival.closed_at) AS busy_until
FROM run_status run JOIN run_status rival USING (work_order_code)
WHERE rival.closed_at > run.submitted_at
  AND (rival.submitted_at < run.submitted_at
       OR rival.submitted_at = run.submitted_at AND rival.run_id < run.run_id)
GROUP BY ALL
