WITH numbered AS (
    SELECT *, count(*) FILTER (amount IS NULL OR amount >= 10)
        OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS breaks
    FROM (SELECT DISTINCT payment_id, user_id, event_time, amount FROM payments)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT l.payment_id, l.user_id, l.event_time AS large_tx_time, l.amount AS large_amount, count(*) AS small_tx_count
FROM numbered l
JOIN numbered s ON s.user_id = l.user_id AND s.breaks = l.breaks - 1
WHERE l.amount > 1000 AND s.amount < 10 AND s.event_time >= l.event_time - INTERVAL 10 MINUTE
GROUP BY ALL
HAVING count(*) >= 3
