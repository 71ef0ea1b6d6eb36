WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS n
    FROM (SELECT DISTINCT * FROM login_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), new_address AS (
    SELECT login_id, user_id, ip, event_time AS login_time, n
    FROM numbered
    WHERE event_type = 'LOGIN_SUCCESS' AND ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY n) = 1
), new_password AS (
    SELECT s.* REPLACE (e.n AS n), e.event_time AS password_time
    FROM new_address s
    JOIN numbered e ON e.user_id = s.user_id AND e.n > s.n AND e.event_time <= s.login_time + INTERVAL 5 MINUTE
    WHERE e.event_type = 'PASSWORD_CHANGE'
    QUALIFY row_number() OVER (PARTITION BY s.login_id ORDER BY e.n) = 1
), new_contact AS (
    SELECT s.* EXCLUDE (n), e.event_time AS contact_time
    FROM new_password s
    JOIN numbered e ON e.user_id = s.user_id AND e.n > s.n AND e.event_time <= s.password_time + INTERVAL 10 MINUTE
    WHERE e.event_type IN ('EMAIL_CHANGE', 'PHONE_CHANGE')
    QUALIFY row_number() OVER (PARTITION BY s.login_id ORDER BY e.n) = 1
)
SELECT s.*, p.event_time AS payment_time, p.payment_id, p.amount
FROM new_contact s
JOIN payments p ON p.user_id = s.user_id
    AND p.event_time > s.contact_time AND p.event_time <= s.contact_time + INTERVAL 24 HOUR
WHERE p.amount > 1000
QUALIFY row_number() OVER (PARTITION BY s.login_id ORDER BY p.event_time, p.payment_id) = 1
