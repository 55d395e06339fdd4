WITH spaced AS (
    SELECT *, epoch_us(submitted_at) - lag(epoch_us(submitted_at))
                  OVER (PARTITION BY work_order_code ORDER BY submitted_at) AS pause_us
    FROM request_intake WHERE accepted
)
SELECT work_order_code, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
       count(*) AS runs,
       count(DISTINCT requester) AS requesters, max(run_id) AS last_run_id
FROM (SELECT *, count(*) FILTER (pause_us >= 1800000000)
                    OVER (PARTITION BY work_order_code ORDER BY submitted_at) AS burst_no
      FROM spaced)
GROUP BY work_order_code, burst_no HAVING count(*) > 1
