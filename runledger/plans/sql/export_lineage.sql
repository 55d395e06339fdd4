WITH RECURSIVE links AS (
    SELECT DISTINCT source, sink FROM run_status JOIN request_intake USING (run_id)
    WHERE job_status = 4 AND source <> sink
), reached(origin, dataset, hops, reached_from) USING KEY (origin, dataset) AS (
    SELECT source, sink, 1, source FROM links WHERE source NOT IN (SELECT sink FROM links)
    UNION ALL
    SELECT step.origin, sink, min(step.hops) + 1, min(source)
    FROM reached step JOIN links ON source = step.dataset
    ANTI JOIN recurring.reached known ON known.origin = step.origin AND known.dataset = sink
    GROUP BY step.origin, sink
)
SELECT * FROM reached
