WITH changes AS (
    SELECT *, CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE starts_with(source_table, 'public.orders')
        AND row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
), latest AS (
    SELECT row_id, arg_max(image, lsn) FILTER (op <> 'd') AS image,
        CASE WHEN arg_max(op, lsn) = 'd' THEN arg_max(commit_time, lsn) END AS deleted_at
    FROM changes
    GROUP BY row_id
), decoded AS (
    SELECT row_id, deleted_at,
        CASE WHEN json_type(image, '$.amount') LIKE '%BIGINT' THEN try_cast(image ->> 'amount' AS BIGINT) END AS amount,
        CASE WHEN json_type(image, '$.status') = 'VARCHAR' THEN image ->> 'status' END AS status,
        CASE WHEN json_type(image, '$.metadata') = 'VARCHAR' AND json_valid(image ->> 'metadata')
            THEN image ->> 'metadata' END AS metadata
    FROM latest
)
SELECT row_id, status, (amount * 0.01)::DECIMAL(18, 2) AS amount_dollars,
    if(amount > 100000, 'large', 'normal') AS category,
    CASE WHEN json_type(metadata, '$.source') = 'VARCHAR' THEN metadata ->> 'source' END AS source_channel, deleted_at
FROM decoded
WHERE amount > 0 AND status <> 'CANCELLED'
