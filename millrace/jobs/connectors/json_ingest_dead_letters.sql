WITH parsed AS (
    SELECT record_id, record_time, body, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM topic_records
    WHERE topic = 'events-json'
), typed AS (
    SELECT record_id, body, doc,
        CASE WHEN json_type(doc, '$.event_id') LIKE '%BIGINT' THEN try_cast(doc ->> 'event_id' AS BIGINT) END AS event_id,
        CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT' THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> 'event_type' END AS event_type,
        CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'amount' AS DECIMAL(38, 20)) END AS amount,
        CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN doc ->> 'category' END AS category,
        coalesce(
            CASE WHEN json_type(doc, '$.event_time') LIKE '%BIGINT'
                    AND try_cast(doc ->> 'event_time' AS BIGINT) BETWEEN 1 AND 253402300799999
                THEN epoch_ms(try_cast(doc ->> 'event_time' AS BIGINT)) END,
            try_strptime(doc ->> 'event_time', ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']),
            record_time
        ) AS event_time,
        coalesce(event_id IS NOT NULL AND user_id IS NOT NULL AND amount BETWEEN 0 AND 99999999.99
            AND replace(category, ' ', '') <> '', false) AS is_valid
    FROM parsed
)
SELECT record_id, if(doc IS NULL, 'parse_error', 'validation_failed') AS outcome, body AS raw_body
FROM typed WHERE NOT is_valid
UNION ALL BY NAME
SELECT record_id, 'ok' AS outcome, event_id, user_id, event_type, amount::DECIMAL(10, 2) AS amount, category, event_time
FROM typed WHERE is_valid
