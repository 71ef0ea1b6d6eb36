WITH RECURSIVE bursts AS (
    SELECT login_id AS first_login_id, user_id, event_time AS fail_start_time,
        lead(event_time, 2) OVER by_user AS fail_end_time, row_number() OVER by_user AS n
    FROM (SELECT DISTINCT login_id, user_id, event_time FROM login_events WHERE event_type = 'LOGIN_FAIL')
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time, login_id)
    QUALIFY fail_end_time <= event_time + INTERVAL 60 SECOND
), matches AS (
    (SELECT * FROM bursts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n) = 1)
    UNION ALL
    (SELECT b.*
     FROM matches m
     JOIN bursts b ON b.user_id = m.user_id AND b.n > m.n + 2
     QUALIFY row_number() OVER (PARTITION BY b.user_id ORDER BY b.n) = 1)
)
SELECT * EXCLUDE (n), 'brute_force' AS reason FROM matches
