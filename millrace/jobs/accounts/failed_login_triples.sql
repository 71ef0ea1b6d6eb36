WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS n
    FROM (SELECT DISTINCT * FROM login_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), failures AS (
    SELECT *, lead(n) OVER (PARTITION BY user_id ORDER BY n) AS next_failure
    FROM numbered
    WHERE event_type = 'LOGIN_FAIL'
), pairs AS (
    SELECT a.login_id AS first_login_id, a.user_id, a.n AS first_n, a.next_failure AS after_first,
        b.login_id, b.n, b.next_failure
    FROM failures a
    JOIN failures b ON b.user_id = a.user_id AND b.n > a.n AND b.event_time <= a.event_time + INTERVAL 60 SECOND
)
SELECT b.first_login_id, b.login_id AS second_login_id, c.login_id AS third_login_id, b.user_id,
    CASE WHEN c.n = b.first_n + 2 THEN 'strict'
         WHEN b.n = b.after_first AND c.n = b.next_failure THEN 'relaxed'
         ELSE 'any' END AS contiguity
FROM pairs b
JOIN pairs c ON c.first_login_id = b.first_login_id AND c.n > b.n
