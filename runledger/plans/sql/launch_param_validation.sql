WITH settings AS (
    SELECT run_id, unnest(['jar_path', 'main_class', 'master', 'deploy_mode']) AS setting,
           unnest([jar_path, main_class, master, deploy_mode]) AS setting_value, true AS is_column
    FROM launch_params
    UNION ALL SELECT run_id, conf_key, conf_value, false FROM effective_conf
), findings AS (
    SELECT *, 'missing' AS fault FROM settings WHERE coalesce(setting_value, '') = ''
    UNION ALL
    SELECT *, 'bad_key' FROM settings WHERE NOT is_column AND NOT starts_with(setting, 'spark.')
    UNION ALL
    SELECT *, 'bad_value' FROM settings
    WHERE setting_value <> '' AND CASE
        WHEN is_column AND setting = 'deploy_mode' THEN setting_value NOT IN ('client', 'cluster')
        WHEN setting IN ('spark.executor.cores', 'spark.executor.instances')
            THEN NOT regexp_full_match(setting_value, '[0-9]{1,9}')
              OR NOT regexp_matches(setting_value, '[1-9]')
        WHEN setting IN ('spark.driver.memory', 'spark.executor.memory')
            THEN NOT regexp_full_match(setting_value, '[0-9]{1,9}[kKmMgGtT][bB]?')
              OR NOT regexp_matches(setting_value, '[1-9]') END
)
SELECT run_id, setting, fault, setting_value FROM findings
QUALIFY row_number() OVER (PARTITION BY run_id, setting, fault ORDER BY is_column DESC) = 1
