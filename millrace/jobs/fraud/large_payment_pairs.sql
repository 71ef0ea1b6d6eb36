WITH spending AS (SELECT DISTINCT payment_id, user_id, event_time, amount FROM payments)
SELECT a.payment_id AS first_payment_id, b.payment_id AS second_payment_id, a.user_id,
    a.amount AS first_amount, b.amount AS second_amount,
    row_number() OVER (PARTITION BY a.payment_id ORDER BY b.event_time, b.payment_id) = 1 AS is_next
FROM spending a
JOIN spending b ON a.user_id = b.user_id
    AND (b.event_time, b.payment_id) > (a.event_time, a.payment_id)
    AND b.event_time <= a.event_time + INTERVAL 1 HOUR
WHERE a.amount > 1000 AND b.amount > 5000
