WITH RECURSIVE instants AS (
    SELECT user_id, event_time, event_time + INTERVAL 5 MINUTE AS emit_time, count(*) AS n
    FROM user_actions
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), successors AS MATERIALIZED (
    SELECT a.user_id, a.event_time, b.event_time AS next_start
    FROM instants a
    ASOF JOIN instants b ON b.user_id = a.user_id AND b.event_time > a.emit_time
), periods AS (
    SELECT user_id, min(event_time) AS period_start FROM instants GROUP BY user_id
    UNION ALL
    SELECT s.user_id, s.next_start
    FROM periods p
    JOIN successors s ON s.user_id = p.user_id AND s.event_time = p.period_start
)
SELECT i.user_id, period_start, period_start + INTERVAL 5 MINUTE AS emit_time, sum(n)::BIGINT AS event_count
FROM instants i
ASOF JOIN periods p ON p.user_id = i.user_id AND p.period_start <= i.event_time
GROUP BY i.user_id, period_start
