WITH numbered AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'LOGIN_FAIL')
        OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS breaks
    FROM (SELECT DISTINCT * FROM login_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT s.login_id, s.user_id, count(*) AS fail_count, min(f.event_time) AS fail_start_time,
    s.event_time AS success_time
FROM numbered s
JOIN numbered f ON f.user_id = s.user_id AND f.breaks = s.breaks - 1
WHERE s.event_type = 'LOGIN_SUCCESS' AND f.event_type = 'LOGIN_FAIL'
    AND f.event_time >= s.event_time - INTERVAL 60 SECOND
GROUP BY ALL
HAVING count(*) >= 3
