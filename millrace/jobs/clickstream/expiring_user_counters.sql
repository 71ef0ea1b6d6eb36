WITH writes AS (
    SELECT user_id, event_time, max(event_time) OVER () AS newest,
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM user_actions
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), counted AS (
    SELECT * FROM writes
    QUALIFY event_time >= max(event_time) FILTER (pause IS NULL OR pause > INTERVAL 1 DAY) OVER (PARTITION BY user_id)
)
SELECT user_id, count(*) AS event_count, min(event_time) AS created_at, max(event_time) + INTERVAL 1 DAY AS expires_at
FROM counted
GROUP BY user_id
HAVING expires_at >= max(newest)
