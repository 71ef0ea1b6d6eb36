WITH RECURSIVE spending AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS n
    FROM (SELECT DISTINCT payment_id, user_id, event_time, amount FROM payments)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
), candidates AS (
    SELECT a.payment_id AS first_payment_id, b.payment_id AS second_payment_id, a.user_id,
        a.amount AS first_amount, b.amount AS second_amount, a.n AS opens, b.n AS closes
    FROM spending a
    JOIN spending b ON a.user_id = b.user_id AND b.n > a.n AND b.amount > a.amount
    WHERE a.amount > 100 AND b.event_time <= a.event_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.payment_id ORDER BY b.n) = 1
), matches AS (
    (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY opens) = 1)
    UNION ALL
    (SELECT c.*
     FROM matches m
     JOIN candidates c ON c.user_id = m.user_id AND c.opens > m.closes
     QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.opens) = 1)
)
SELECT * EXCLUDE (opens, closes) FROM matches
