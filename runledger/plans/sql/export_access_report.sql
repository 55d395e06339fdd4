SELECT coalesce(requester, '') AS requester, coalesce(source, '') AS source, count(*) AS runs,
       count(*) FILTER (job_status = 4) AS successful_runs,
       count(DISTINCT sink) FILTER (job_status = 4) AS sinks,
       max(closed_at) FILTER (job_status = 4) AS last_export_at,
       coalesce(sum(reported) FILTER (job_status = 4), 0)::BIGINT AS rows_exported,
       count(*) FILTER (job_status = 4 AND reported IS NULL) AS unreported_runs
FROM run_volumes GROUP BY 1, 2
