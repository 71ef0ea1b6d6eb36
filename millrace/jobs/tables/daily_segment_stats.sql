WITH profiles AS (
    SELECT * FROM profile_versions
    QUALIFY row_number() OVER (PARTITION BY user_id, update_time ORDER BY version_id DESC) = 1
)
SELECT segment, event_time::DATE AS event_date, count(*) AS total_events, sum(amount)::DECIMAL(18, 2) AS total_spend
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM user_actions WHERE event_time IS NOT NULL) a
ASOF JOIN profiles p ON p.user_id = a.user_id AND p.update_time <= a.hour_start
WHERE NOT is_deleted
GROUP BY ALL
