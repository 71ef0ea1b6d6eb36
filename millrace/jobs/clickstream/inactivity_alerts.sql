SELECT user_id, event_time AS last_event_time, event_time + INTERVAL 30 MINUTE AS alert_time
FROM (SELECT DISTINCT user_id, event_time FROM user_actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
QUALIFY (lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= alert_time) IS NOT TRUE
