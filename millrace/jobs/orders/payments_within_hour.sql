SELECT DISTINCT payment_id, order_id, o.amount AS order_amount, status,
    o.event_time AS order_time, p.event_time AS payment_time
FROM order_stream o
JOIN payments p USING (order_id)
WHERE p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 1 HOUR
