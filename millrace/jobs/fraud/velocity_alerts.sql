WITH RECURSIVE spending AS (
    SELECT DISTINCT payment_id, user_id, event_time, amount
    FROM payments
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
), excessive AS (
    SELECT p.payment_id, p.user_id, p.event_time, sum(e.amount) AS total
    FROM spending p
    JOIN spending e ON e.user_id = p.user_id
        AND e.event_time >= p.event_time - INTERVAL 5 MINUTE
        AND (e.event_time, e.payment_id) <= (p.event_time, p.payment_id)
    GROUP BY ALL
    HAVING total > 1000
), alerts AS (
    (SELECT * FROM excessive QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, payment_id) = 1)
    UNION ALL
    (SELECT e.*
     FROM alerts a
     JOIN excessive e ON e.user_id = a.user_id AND e.event_time > a.event_time + INTERVAL 60 SECOND
     QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY e.event_time, e.payment_id) = 1)
)
SELECT payment_id, user_id, event_time, total::DECIMAL(18, 2) AS total_5min, 'HIGH_VELOCITY' AS alert_type
FROM alerts
