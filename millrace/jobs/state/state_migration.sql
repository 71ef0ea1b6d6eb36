SELECT user_id, event_type, count(*) AS event_count,
    greatest(max(arrival_time), TIMESTAMP '2026-03-07') AS last_updated
FROM user_actions
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
