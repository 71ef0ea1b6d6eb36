SELECT DISTINCT event_id, user_id, product_id, event_time AS cart_time, event_time + INTERVAL 30 MINUTE AS timeout_time
FROM user_actions a
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM user_actions c
    WHERE c.event_type = 'checkout' AND c.user_id = a.user_id
        AND (c.event_time, c.event_id) > (a.event_time, a.event_id)
        AND c.event_time <= a.event_time + INTERVAL 30 MINUTE
)
