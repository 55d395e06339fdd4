SELECT run_id, is_async, application_id,
       CASE WHEN NOT is_async THEN regexp_replace(body, '[\r\n]', '', 'g') END AS history
FROM request_intake LEFT JOIN final_states USING (run_id)
LEFT JOIN app_history USING (application_id)
WHERE accepted
