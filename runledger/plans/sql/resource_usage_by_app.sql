WITH amounts AS (
    SELECT run_id, conf_key,
           try_cast(regexp_extract(conf_value, '^[0-9]+') AS DOUBLE)
               * CASE lower(regexp_extract(conf_value, '[A-Za-z]'))
                     WHEN 'k' THEN 1 / 1048576 WHEN 'm' THEN 1 / 1024 WHEN 't' THEN 1024 ELSE 1 END
               AS amount
    FROM effective_conf ANTI JOIN launch_param_validation USING (run_id)
), priced AS (
    SELECT run_id, final_state, run_us / 3600000000 AS hours,
           coalesce(max(amount) FILTER (conf_key = 'spark.executor.instances'), 1) AS executors,
           executors * max(amount) FILTER (conf_key = 'spark.executor.cores') AS cores,
           executors * max(amount) FILTER (conf_key = 'spark.executor.memory')
               + max(amount) FILTER (conf_key = 'spark.driver.memory') AS gib
    FROM amounts JOIN run_durations USING (run_id) WHERE run_us >= 0
    GROUP BY run_id, final_state, run_us
)
SELECT app_name, count(*) AS runs, count(hours) AS priced_runs,
       coalesce(sum(cores * hours), 0) AS core_hours, coalesce(sum(gib * hours), 0) AS gib_hours,
       coalesce(sum(cores * hours) FILTER (final_state <> 'FINISHED'), 0) AS wasted_core_hours
FROM request_intake LEFT JOIN priced USING (run_id) WHERE accepted GROUP BY app_name
