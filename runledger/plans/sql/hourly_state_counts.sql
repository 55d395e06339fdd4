SELECT to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(event_time))))) AS hour_start,
       state_name AS state,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) <= 3600000000)
           AS on_time_events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events
FROM named_state_events GROUP BY 1, 2
