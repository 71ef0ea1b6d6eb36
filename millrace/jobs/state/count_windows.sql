SELECT user_id, row_number() OVER in_order // 100 AS firing,
    lag(event_id, 99) OVER in_order AS first_event_id, event_id AS last_event_id,
    (sum(amount) OVER (in_order ROWS 99 PRECEDING))::DECIMAL(18, 2) AS batch_amount,
    row_number() OVER in_order AS total_count, (sum(amount) OVER in_order)::DECIMAL(18, 2) AS total_amount
FROM (SELECT DISTINCT user_id, event_id, arrival_time, coalesce(amount, 0) AS amount FROM user_actions)
WHERE user_id IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY arrival_time, event_id)
QUALIFY total_count % 100 = 0
