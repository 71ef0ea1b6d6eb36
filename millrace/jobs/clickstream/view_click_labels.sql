WITH actions AS (
    SELECT DISTINCT event_id, user_id, session_id, product_id, event_type, event_time
    FROM user_actions
    WHERE event_time IS NOT NULL
)
SELECT v.event_id AS view_event_id, c.event_id AS click_event_id, v.user_id, v.session_id, v.product_id,
    v.event_time AS view_time, c.event_time AS click_time, c.event_id IS NOT NULL AS clicked
FROM (FROM actions WHERE event_type = 'view') v
LEFT JOIN (FROM actions WHERE event_type = 'click') c
    ON c.session_id = v.session_id AND c.product_id = v.product_id
    AND c.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 1 HOUR
