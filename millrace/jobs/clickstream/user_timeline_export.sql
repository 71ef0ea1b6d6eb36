WITH entries AS (
    SELECT 'action' AS stream, event_id AS source_id, user_id, event_time, event_type, amount FROM user_actions
    UNION SELECT 'login', login_id, user_id, event_time, event_type, NULL FROM login_events
    UNION SELECT 'order', order_id, user_id, event_time, NULL, amount FROM order_stream
    UNION SELECT 'payment', payment_id, user_id, event_time, NULL, amount FROM payments
)
SELECT stream, source_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time, stream, source_id) AS seq,
    event_time, event_type, amount
FROM entries
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
