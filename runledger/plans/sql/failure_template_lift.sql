WITH closed AS (SELECT run_id, job_status > 4 AS failed FROM run_status WHERE job_status <> 3)
SELECT template, count(*) AS runs, count(*) FILTER (failed) AS unsuccessful_runs,
       unsuccessful_runs / runs AS failure_rate,
       count(*) FILTER (failed) / (SELECT nullif(sum(failed::INT), 0) FROM closed) AS coverage,
       avg(failed::INT) / (SELECT nullif(avg(failed::INT), 0) FROM closed) AS lift
FROM (SELECT DISTINCT run_id, template FROM line_templates) JOIN closed USING (run_id)
GROUP BY template HAVING count(*) >= 5
