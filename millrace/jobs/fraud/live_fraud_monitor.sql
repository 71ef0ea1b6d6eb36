WITH events AS (
    SELECT DISTINCT true AS is_login, login_id AS id, user_id, event_time, arrival_time, event_type, ip FROM login_events
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_login, payment_id AS id, user_id, event_time, arrival_time, amount FROM payments
), judged AS (
    SELECT *, event_time + INTERVAL 20 SECOND < max(event_time) OVER (
        PARTITION BY is_login ORDER BY arrival_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS is_late
    FROM events
), seen AS MATERIALIZED (
    SELECT *, row_number() OVER own AS n, lag(event_time, 3) OVER own AS third_last_time,
        count(*) FILTER (amount < 10) OVER (own ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS probes
    FROM judged, (VALUES (true), (false)) passes(is_live)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (is_live AND is_late) IS NOT TRUE
    WINDOW own AS (PARTITION BY is_live, is_login, user_id ORDER BY event_time, id)
), new_address AS (
    FROM seen WHERE event_type = 'LOGIN_SUCCESS' AND ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_live, user_id, ip ORDER BY n) = 1
), matched AS (
    SELECT 'card_testing' AS pattern, is_live, id, user_id, event_time, amount
    FROM seen WHERE amount > 1000 AND probes = 3 AND event_time <= third_last_time + INTERVAL 10 MINUTE
    UNION ALL
    SELECT 'takeover', paid.is_live, paid.id, paid.user_id, paid.event_time, paid.amount
    FROM new_address l
    ASOF JOIN (FROM seen WHERE event_type = 'PASSWORD_CHANGE') p
        ON p.is_live = l.is_live AND p.user_id = l.user_id AND l.n < p.n
    ASOF JOIN (FROM seen WHERE event_type IN ('EMAIL_CHANGE', 'PHONE_CHANGE')) c
        ON c.is_live = l.is_live AND c.user_id = l.user_id AND p.n < c.n
    ASOF JOIN (FROM seen WHERE amount > 1000) paid
        ON paid.is_live = l.is_live AND paid.user_id = l.user_id AND c.event_time < paid.event_time
    WHERE p.event_time <= l.event_time + INTERVAL 5 MINUTE AND c.event_time <= p.event_time + INTERVAL 10 MINUTE
        AND paid.event_time <= c.event_time + INTERVAL 24 HOUR
)
SELECT pattern, id AS payment_id, user_id, event_time, amount,
    CASE WHEN bool_and(is_live) THEN 'withdrawn' WHEN bool_or(is_live) THEN 'confirmed' ELSE 'recovered' END AS outcome
FROM matched
GROUP BY ALL
