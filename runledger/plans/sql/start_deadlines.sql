SELECT request.run_id, work_order_code, count(event_time) > 0 AS met_deadline,
       min(event_time) AS started_at, epoch_us(min(event_time)) - epoch_us(submitted_at) AS wait_us
FROM request_intake request LEFT JOIN state_events event
  ON event.run_id = request.run_id AND state = 'RUNNING'
 AND epoch_us(event_time) - epoch_us(submitted_at) BETWEEN 0 AND 300000000
WHERE accepted GROUP BY request.run_id, work_order_code, submitted_at
