WITH writes AS (
    SELECT *, make_timestamp(epoch_us(written_at))::DATE AS write_day FROM job_log_writes
), days AS (
    SELECT unnest(generate_series(min(write_day), max(write_day), INTERVAL 1 DAY))::DATE
               AS audit_day
    FROM writes
), standing AS (
    SELECT audit_day, work_order_code, last(job_status ORDER BY run_id, phase) AS job_status
    FROM days JOIN writes ON write_day <= audit_day GROUP BY ALL
), counts AS (
    SELECT audit_day, job_status, count(work_order_code) AS work_orders
    FROM (SELECT audit_day, unnest((SELECT list(DISTINCT job_status) FROM writes)) AS job_status
          FROM days)
    LEFT JOIN standing USING (audit_day, job_status) GROUP BY ALL
)
SELECT *, work_orders - lag(work_orders, 1, 0) OVER (PARTITION BY job_status ORDER BY audit_day)
              AS net_change
FROM counts
