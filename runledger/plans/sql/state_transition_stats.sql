SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT run_id) AS runs,
       sum(length_us)::BIGINT AS total_us, max(length_us) AS longest_us
FROM (SELECT run_id, lag(state_name) OVER run AS from_state, state_name AS to_state,
             epoch_us(event_time) - epoch_us(lag(event_time) OVER run) AS length_us
      FROM named_state_events WINDOW run AS (PARTITION BY run_id ORDER BY seq))
WHERE from_state IS NOT NULL
GROUP BY ALL
