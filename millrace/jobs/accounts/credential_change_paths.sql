WITH RECURSIVE lettered AS (
    SELECT DISTINCT login_id, user_id, event_time,
        CASE event_type WHEN 'LOGIN_RECOVERY' THEN 'r' WHEN 'PASSWORD_CHANGE' THEN 'p' WHEN 'LOGIN_SUCCESS' THEN 's'
            WHEN 'EMAIL_CHANGE' THEN 'c' WHEN 'PHONE_CHANGE' THEN 'c' WHEN 'LOGOUT' THEN 'o' ELSE 'x' END AS letter
    FROM login_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS n FROM lettered
), candidates AS (
    SELECT a.login_id, a.user_id, a.n,
        regexp_extract(string_agg(b.letter, '' ORDER BY b.n), '^((?:rp|sc{1,2})(.{0,3}?)[so])', ['whole', 'middle'])
            AS found
    FROM numbered a
    JOIN numbered b ON b.user_id = a.user_id AND b.n >= a.n AND b.event_time <= a.event_time + INTERVAL 10 MINUTE
    GROUP BY ALL
    HAVING found['whole'] <> ''
), matches AS (
    (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n) = 1)
    UNION ALL
    (SELECT c.*
     FROM matches m
     JOIN candidates c ON c.user_id = m.user_id AND c.n >= m.n + length(m.found.whole)
     QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.n) = 1)
)
SELECT m.login_id AS first_login_id, e.login_id AS last_login_id, m.user_id,
    CASE WHEN m.found.whole LIKE 'r%' THEN 'recovery' ELSE 'contact' END AS path,
    length(m.found.middle) AS middle_count, length(m.found.whole) AS row_count
FROM matches m
JOIN numbered e ON e.user_id = m.user_id AND e.n = m.n + length(m.found.whole) - 1
