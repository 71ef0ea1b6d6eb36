SELECT *, lag(amount) OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS previous_amount
FROM (
    SELECT DISTINCT payment_id, user_id, event_time, amount
    FROM payments
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
)
QUALIFY amount > 10 * previous_amount
