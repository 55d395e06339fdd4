WITH base AS (
    SELECT run_id,
           unnest(['spark.driver.memory', 'spark.executor.memory', 'spark.executor.cores']) AS key,
           unnest([driver_memory, executor_memory, executor_cores]) AS value, true AS is_base
    FROM launch_params
), given AS (
    SELECT run_id, unnest(map_keys(other_conf)) AS key, unnest(map_values(other_conf)) AS value,
           true AS is_given
    FROM launch_params
)
SELECT run_id, key AS conf_key, if(is_given, given.value, base.value) AS conf_value,
       CASE WHEN is_base AND is_given THEN 'override' WHEN is_base THEN 'base' ELSE 'extra' END
           AS origin
FROM base FULL JOIN given USING (run_id, key)
