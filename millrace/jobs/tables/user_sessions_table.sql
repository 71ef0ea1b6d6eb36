WITH pauses AS (
    SELECT user_id, event_time, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM user_actions
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM pauses
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS event_count
FROM numbered
GROUP BY user_id, n
