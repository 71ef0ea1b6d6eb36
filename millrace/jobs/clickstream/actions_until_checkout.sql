WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'checkout')
        OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS checkouts_to_come
    FROM (SELECT DISTINCT user_id, event_id, event_time, event_type FROM user_actions)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, max(event_id) FILTER (event_type = 'checkout') AS checkout_id, min(event_time) AS first_time,
    max(event_time) AS checkout_time, count(*) AS action_count,
    count(*) FILTER (event_type = 'add_to_cart') AS addition_count
FROM numbered
WHERE checkouts_to_come > 0
GROUP BY user_id, checkouts_to_come
