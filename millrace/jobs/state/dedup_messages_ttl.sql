WITH RECURSIVE messages AS (
    SELECT DISTINCT event_id, message_id, user_id, arrival_time FROM user_actions
), passed AS (
    (SELECT * FROM messages
     QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY message_id ORDER BY arrival_time, event_id) = 1)
    UNION ALL
    (SELECT m.*
     FROM passed p
     JOIN messages m ON m.message_id = p.message_id AND m.arrival_time >= p.arrival_time + INTERVAL 7 DAY
     QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY m.arrival_time, m.event_id) = 1)
)
SELECT * FROM passed
