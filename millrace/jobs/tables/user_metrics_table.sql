SELECT user_id, count(*) AS event_count, sum(amount)::DECIMAL(18, 2) AS total_spend, max(event_time) AS last_event
FROM user_actions
WHERE user_id IS NOT NULL
GROUP BY user_id
