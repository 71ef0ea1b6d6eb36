SELECT user_id, event_time::DATE AS event_date, sum(amount)::DECIMAL(18, 2) AS total_amount, count(*) AS tx_count
FROM payments
WHERE currency = 'USD' AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
