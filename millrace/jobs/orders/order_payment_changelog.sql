WITH unpaid AS (
    SELECT DISTINCT order_id, amount, arrival_time
    FROM order_stream o
    WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.arrival_time <= o.arrival_time)
)
SELECT DISTINCT order_id, payment_id, '+I' AS row_kind, o.amount AS order_amount, status,
    greatest(o.arrival_time, p.arrival_time) AS change_time
FROM order_stream o
JOIN payments p USING (order_id)
UNION ALL
SELECT order_id, NULL, '+I', amount, NULL, arrival_time FROM unpaid
UNION ALL
SELECT order_id, NULL, '-D', u.amount, NULL, min(p.arrival_time)
FROM unpaid u
JOIN payments p USING (order_id)
GROUP BY order_id, u.amount
