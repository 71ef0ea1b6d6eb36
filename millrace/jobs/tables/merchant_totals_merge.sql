SELECT merchant_id, count(*) AS payment_count, sum(amount)::DECIMAL(18, 2) AS total, max(amount) AS max_amount,
    avg(amount) AS mean_amount, max(event_time) AS last_time,
    first(payment_id ORDER BY arrival_time, payment_id) AS first_payment_id,
    first(amount ORDER BY arrival_time, payment_id) AS first_amount
FROM payments
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
