WITH spending AS (
    SELECT DISTINCT payment_id, user_id, event_time, amount
    FROM payments
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
), pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS pause
    FROM spending
), sprees AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS spree
    FROM pauses
)
SELECT payment_id, user_id, event_time,
    (sum(amount) OVER (PARTITION BY user_id, spree ORDER BY event_time, payment_id))::DECIMAL(18, 2) AS running_total
FROM sprees
QUALIFY running_total > 10000
