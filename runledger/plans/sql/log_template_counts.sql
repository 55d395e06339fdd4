SELECT template, count(*) AS line_count, count(DISTINCT run_id) AS run_count,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM line_templates GROUP BY template
