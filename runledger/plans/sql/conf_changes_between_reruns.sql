WITH pairs AS (
    SELECT run_id, work_order_code,
           lag(run_id) OVER (PARTITION BY work_order_code ORDER BY run_id) AS previous_run_id
    FROM request_intake SEMI JOIN launch_params USING (run_id) WHERE accepted
    QUALIFY previous_run_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, conf_key, conf_value AS old_value, true AS had
    FROM pairs JOIN effective_conf conf ON conf.run_id = previous_run_id
), later AS (
    SELECT pairs.*, conf_key, conf_value AS new_value, true AS has
    FROM pairs JOIN effective_conf USING (run_id)
)
SELECT run_id, conf_key, work_order_code, previous_run_id,
       CASE WHEN had IS NULL THEN 'added' WHEN has IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_value, new_value
FROM earlier FULL JOIN later USING (run_id, work_order_code, previous_run_id, conf_key)
WHERE had IS NULL OR has IS NULL OR old_value IS DISTINCT FROM new_value
