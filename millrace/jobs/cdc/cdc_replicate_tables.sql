WITH winners AS (
    SELECT if(source_table = 'public.customers', 'customers', 'orders') AS sink_table, row_id, lsn,
        CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE (source_table = 'public.customers' OR starts_with(source_table, 'public.orders'))
        AND row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY sink_table, row_id ORDER BY lsn DESC) = 1 AND op <> 'd'
)
SELECT sink_table, row_id, lsn,
    CASE WHEN json_type(image, '$.customer_id') LIKE '%BIGINT' THEN try_cast(image ->> 'customer_id' AS BIGINT) END
        AS customer_id,
    CASE WHEN json_type(image, '$.amount') LIKE '%BIGINT' THEN try_cast(image ->> 'amount' AS BIGINT) END AS amount,
    CASE WHEN json_type(image, '$.status') = 'VARCHAR' THEN image ->> 'status' END AS status,
    CASE WHEN json_type(image, '$.currency') = 'VARCHAR' THEN image ->> 'currency'
        WHEN sink_table = 'orders' AND NOT json_exists(image, '$.currency') THEN 'USD' END AS currency,
    CASE WHEN json_type(image, '$.name') = 'VARCHAR' THEN image ->> 'name' END AS name,
    CASE WHEN json_type(image, '$.email') = 'VARCHAR' THEN image ->> 'email' END AS email,
    CASE WHEN json_type(image, '$.created_at') LIKE '%BIGINT' THEN epoch_ms((image ->> 'created_at')::BIGINT) END
        AS created_at
FROM winners
