WITH profiles AS (
    SELECT * FROM profile_versions
    QUALIFY row_number() OVER (PARTITION BY user_id, update_time ORDER BY version_id DESC) = 1
), covers AS (
    SELECT a.user_id, event_time, event_time + to_minutes(if(segment = 'vip' AND NOT is_deleted, 60, 30)) AS cover_end
    FROM (SELECT * FROM user_actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL) a
    ASOF LEFT JOIN profiles p ON p.user_id = a.user_id AND p.update_time <= a.event_time
), marked AS (
    SELECT *, event_time > max(cover_end)
        OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS opens
    FROM covers
)
SELECT user_id, min(event_time) AS session_start, max(cover_end) AS session_end, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS n FROM marked)
GROUP BY user_id, n
