SELECT work_order_code, if(a.run_id = p.run_id, 'same_run', 'older_run') AS conflict,
       a.run_id AS arrived_run_id, a.phase AS arrived_phase, a.job_status AS arrived_status,
       p.run_id AS proper_run_id, p.phase AS proper_phase, p.job_status AS proper_status
FROM (SELECT * FROM job_log_writes
      QUALIFY row_number() OVER (
          PARTITION BY work_order_code ORDER BY written_at DESC, run_id DESC, phase DESC) = 1) a
JOIN latest_write_per_work_order p USING (work_order_code)
WHERE a.run_id <> p.run_id OR a.phase <> p.phase
