WITH spans AS (
    SELECT epoch_us(started_at) AS start_us, epoch_us(ended_at) AS end_us
    FROM run_durations WHERE run_us > 0
), clipped AS (
    SELECT hour_us, greatest(start_us, hour_us) AS from_us,
           least(end_us, hour_us + 3600000000) AS to_us
    FROM (SELECT *, unnest(range(epoch_us(date_trunc('hour', make_timestamp(start_us))), end_us,
                                 3600000000)) AS hour_us FROM spans)
), levels AS (
    SELECT hour_us, moment, count(*) AS active
    FROM (SELECT DISTINCT hour_us, from_us AS moment FROM clipped) JOIN clipped USING (hour_us)
    WHERE from_us <= moment AND moment < to_us GROUP BY ALL
)
SELECT to_timestamp(hour_us // 1000000) AS hour_start, count(*) AS active_runs, peak_runs,
       sum(to_us - from_us)::BIGINT AS busy_us
FROM clipped
JOIN (SELECT hour_us, max(active) AS peak_runs FROM levels GROUP BY ALL) USING (hour_us)
GROUP BY hour_us, peak_runs
