WITH actions AS MATERIALIZED (
    SELECT DISTINCT event_id, user_id, event_time, arrival_time FROM user_actions WHERE event_time IS NOT NULL
), steps AS (
    SELECT window_start, window_start + to_minutes(unnest(range(1, 1441))) AS window_end
    FROM (SELECT DISTINCT event_time::DATE::TIMESTAMP AS window_start FROM actions)
), watermarks AS (
    SELECT watermark, min(arrival_time) AS fired_at
    FROM (SELECT arrival_time, max(event_time) OVER (ORDER BY arrival_time) - INTERVAL 20 SECOND AS watermark FROM actions)
    GROUP BY watermark
), firings AS MATERIALIZED (
    SELECT window_start, window_end, fired_at FROM steps ASOF LEFT JOIN watermarks ON window_end <= watermark
)
SELECT window_start, window_end, window_end = window_start + INTERVAL 1 DAY AS is_final, fired_at,
    count(*) AS action_count, count(DISTINCT user_id) AS active_users
FROM firings
JOIN actions ON event_time::DATE = window_start::DATE AND event_time < window_end
    AND arrival_time <= coalesce(fired_at, 'infinity')
GROUP BY ALL
