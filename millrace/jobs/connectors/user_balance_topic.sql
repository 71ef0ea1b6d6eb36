WITH objects AS (
    SELECT record_time, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS event
    FROM topic_records
    WHERE topic = 'events-json'
), events AS (
    SELECT try_cast(event ->> 'user_id' AS BIGINT) AS user_id, try_cast(event ->> 'event_id' AS BIGINT) AS event_id,
        try_cast(event ->> 'amount' AS DECIMAL(10, 2)) AS amount, min(record_time) AS event_time
    FROM objects
    WHERE json_type(event, '$.user_id') LIKE '%BIGINT' AND json_type(event, '$.event_id') LIKE '%BIGINT'
        AND json_type(event, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND abs(try_cast(event ->> 'amount' AS DOUBLE)) <= 99999999.99
    GROUP BY ALL
), balances AS (
    SELECT user_id, sum(amount)::DECIMAL(15, 2) AS balance, max(event_time) AS last_update
    FROM events
    WHERE user_id IS NOT NULL AND event_id IS NOT NULL
    GROUP BY user_id
)
SELECT *, '{"user_id":' || user_id || '}' AS msg_key,
    '{"user_id":' || user_id || ',"balance":' || balance
        || ',"last_update":"' || strftime(last_update, '%Y-%m-%dT%H:%M:%S.%f') || '"}' AS msg_value
FROM balances
