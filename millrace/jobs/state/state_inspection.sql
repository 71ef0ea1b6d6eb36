SELECT user_id, count(*) AS total_transactions, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS total_amount,
    max(event_time) AS last_seen_at
FROM payments
WHERE user_id IS NOT NULL
GROUP BY user_id
