SELECT * FROM (SELECT * FROM running_records UNION ALL SELECT * FROM closing_records)
QUALIFY row_number() OVER (PARTITION BY work_order_code ORDER BY run_id DESC, phase DESC) = 1
