WITH sides AS (
    SELECT DISTINCT true AS is_order, order_id AS id, user_id, event_time, amount FROM order_stream
    UNION ALL
    SELECT DISTINCT false, payment_id, user_id, event_time, amount FROM payments
)
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    (sum(amount) FILTER (is_order))::DECIMAL(18, 2) AS total_orders,
    (sum(amount) FILTER (NOT is_order))::DECIMAL(18, 2) AS total_payments
FROM sides
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT is_order) = 2
