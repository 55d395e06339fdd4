SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_day, count(*) AS line_count,
       count(DISTINCT run_id) AS run_count, count(*) FILTER (was_masked) AS masked_lines,
       sum(strlen(line))::BIGINT AS text_bytes
FROM masked_shipped_lines GROUP BY 1
QUALIFY max(log_day) OVER () - log_day < 30
