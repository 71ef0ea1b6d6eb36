WITH RECURSIVE parsed AS (
    SELECT record_id, record_time, CASE WHEN json_valid(body) THEN body END AS body
    FROM topic_records
    WHERE topic = 'order-commands'
), commands AS (
    SELECT record_id, record_time, try_cast(body ->> 'order_id' AS BIGINT) AS order_id,
        body ->> 'request_id' AS request_id, body ->> 'type' AS kind,
        coalesce(list_sum([
            price::VARCHAR::DECIMAL(36, 18) FOR price IN json_extract(body, '$.items[*].price')
            IF json_type(price) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ]), 0)::DECIMAL(18, 2) AS cost,
        row_number() OVER (PARTITION BY order_id ORDER BY record_time, record_id) AS n
    FROM parsed
    WHERE json_type(body, '$.order_id') IN ('BIGINT', 'UBIGINT') AND order_id IS NOT NULL
        AND json_type(body, '$.request_id') = 'VARCHAR' AND kind IN ('place', 'pay', 'cancel')
), steps AS (
    SELECT DISTINCT order_id, 0::BIGINT AS n, NULL::BIGINT AS record_id, NULL::VARCHAR AS request_id,
        NULL::VARCHAR AS event, NULL::VARCHAR AS status, NULL::DECIMAL(18, 2) AS total,
        []::STRUCT(request VARCHAR, seen TIMESTAMP)[] AS processed
    FROM commands
    UNION ALL
    SELECT c.order_id, c.n, c.record_id, c.request_id,
        CASE WHEN len([
                p FOR p IN s.processed IF p.request = c.request_id AND p.seen + INTERVAL 24 HOUR > c.record_time
            ]) > 0 THEN NULL
            WHEN c.kind = 'place' AND s.status IS NULL THEN 'PLACED'
            WHEN c.kind = 'pay' AND s.status = 'PLACED' THEN 'PAID'
            WHEN c.kind = 'cancel' AND s.status = 'PLACED' THEN 'CANCELLED'
            ELSE 'REJECTED' END AS caused,
        coalesce(nullif(caused, 'REJECTED'), s.status),
        if(caused = 'PLACED', c.cost, s.total),
        if(caused IS NULL, s.processed, list_append(s.processed, {'request': c.request_id, 'seen': c.record_time}))
    FROM steps s
    JOIN commands c ON c.order_id = s.order_id AND c.n = s.n + 1
)
SELECT record_id, order_id, request_id, event, status, total FROM steps WHERE event IS NOT NULL
