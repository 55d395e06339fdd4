WITH listed AS (
    SELECT application_id, if(json_valid(body), body, '{}') -> '$.attempts[*]' AS attempts
    FROM app_history
), attempts AS (
    SELECT application_id, (generate_subscripts(attempts, 1) - 1)::INT AS attempt_pos,
           unnest(attempts) AS attempt
    FROM listed
), timed AS (
    SELECT *, [CASE WHEN regexp_full_match(millis::VARCHAR, '[0-9]{1,13}')
                    THEN make_timestamptz(try_cast(millis::VARCHAR AS BIGINT) * 1000) END
               FOR millis IN json_extract(attempt, ['$.startTimeEpoch', '$.endTimeEpoch'])] AS times
    FROM attempts
)
SELECT application_id, attempt_pos,
       CASE WHEN json_type(attempt, '$.attemptId') = 'VARCHAR' THEN attempt ->> '$.attemptId' END
           AS attempt_id,
       times[1] AS started_at, times[2] AS ended_at,
       CASE (attempt -> '$.completed')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS completed
FROM timed
