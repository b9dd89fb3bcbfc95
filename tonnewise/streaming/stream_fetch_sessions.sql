-- The retry sessions after all responses have arrived.
WITH pauses AS (
    SELECT *, epoch_us(fetched_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY kind, request ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT * FROM entity_responses)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY kind, request ORDER BY fetched_at) AS session_no
    FROM pauses
)
SELECT kind, request, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
       count(*) FILTER (coalesce(http_status, 0) != 200) AS failures,
       last(coalesce(http_status, 0) = 200 ORDER BY fetched_at, response_id) AS succeeded
FROM numbered GROUP BY kind, request, session_no
