WITH placed AS (
    SELECT DISTINCT order_id, event_time AS order_time FROM order_stream WHERE event_time IS NOT NULL
), paid AS (
    SELECT *, lead(payment_time) OVER (PARTITION BY order_id ORDER BY payment_time, payment_id) AS next_time,
        row_number() OVER (PARTITION BY order_id ORDER BY payment_time, payment_id) AS n
    FROM (SELECT DISTINCT order_id, payment_id, event_time AS payment_time FROM payments)
    WHERE order_id IS NOT NULL AND payment_time IS NOT NULL
), pairs AS (
    -- The last payment still waiting when the order comes, else the first one after it.
    SELECT order_id, payment_id, 'matched' AS outcome, order_time, payment_time
    FROM placed
    JOIN paid USING (order_id)
    WHERE payment_time BETWEEN order_time - INTERVAL 1 HOUR AND order_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY if(payment_time < order_time, -n, n)) = 1
)
SELECT * FROM pairs
UNION ALL
SELECT order_id, NULL, 'order_timeout', order_time, NULL FROM placed ANTI JOIN pairs USING (order_id)
UNION ALL
SELECT order_id, payment_id,
    if(next_time <= payment_time + INTERVAL 1 HOUR, 'payment_replaced', 'payment_timeout'), NULL, payment_time
FROM paid ANTI JOIN pairs USING (payment_id)
