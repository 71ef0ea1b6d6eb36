WITH current_orders AS (
    SELECT CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE starts_with(source_table, 'public.orders')
        AND row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lsn DESC) = 1 AND op <> 'd'
)
SELECT try_cast(image ->> 'customer_id' AS BIGINT) AS customer_id, count(*) AS active_count,
    sum(CASE WHEN json_type(image, '$.amount') LIKE '%BIGINT' THEN try_cast(image ->> 'amount' AS BIGINT) END)::BIGINT
        AS total_active
FROM current_orders
WHERE json_type(image, '$.customer_id') LIKE '%BIGINT' AND (image ->> 'status') IN ('PENDING', 'PROCESSING')
GROUP BY ALL
