SELECT run_id, source, requester, reported AS rows_exported,
       quantile_disc(reported, 0.5) OVER recent AS usual_rows,
       (count(*) OVER recent)::INT AS history_runs
FROM run_volumes WHERE job_status = 4 AND source IS NOT NULL AND reported IS NOT NULL
WINDOW recent AS (PARTITION BY source ORDER BY run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY history_runs >= 3 AND rows_exported > 5 * usual_rows
