WITH winners AS (
    SELECT CASE WHEN starts_with(source_table, 'public.orders') THEN 'fact_orders'
            WHEN source_table = 'public.order_items' THEN 'fact_order_items'
            WHEN source_table = 'public.customers' THEN 'dim_customers'
            WHEN source_table = 'public.products' THEN 'dim_products' END AS sink_table,
        row_id, lsn, CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE sink_table IS NOT NULL AND row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY sink_table, row_id ORDER BY lsn DESC) = 1 AND op <> 'd'
), decoded AS (
    SELECT sink_table, row_id, lsn,
        CASE WHEN json_type(image, '$.amount') LIKE '%BIGINT' THEN try_cast(image ->> 'amount' AS BIGINT) END AS amount,
        CASE WHEN json_type(image, '$.created_at') LIKE '%BIGINT'
            THEN epoch_ms((image ->> 'created_at')::BIGINT)::DATE END AS created_on,
        CASE WHEN json_type(image, '$.email') = 'VARCHAR' THEN image ->> 'email' END AS email,
        CASE WHEN json_type(image, '$.inventory_count') LIKE '%BIGINT'
            THEN try_cast(image ->> 'inventory_count' AS BIGINT) END AS inventory
    FROM winners
    WHERE (sink_table = 'dim_customers' AND json_type(image, '$.deleted_at') LIKE '%BIGINT') IS NOT TRUE
)
SELECT sink_table, row_id, lsn, (amount * 0.01)::DECIMAL(18, 2) AS amount_dollars, created_on AS order_date,
    CASE WHEN amount > 100000 THEN 'large' WHEN amount > 10000 THEN 'medium' ELSE 'small' END AS order_size
FROM decoded WHERE sink_table = 'fact_orders'
UNION ALL BY NAME
SELECT sink_table, row_id, lsn FROM decoded WHERE sink_table = 'fact_order_items'
UNION ALL BY NAME
SELECT sink_table, row_id, lsn, upper(replace(email, 'ß', 'SS')) AS email_normalized,
    date_sub('year', created_on, DATE '2026-03-12') AS account_age_years
FROM decoded WHERE sink_table = 'dim_customers'
UNION ALL BY NAME
SELECT sink_table, row_id, lsn,
    CASE WHEN inventory = 0 THEN 'out_of_stock' WHEN inventory < 10 THEN 'low_stock' ELSE 'available' END AS stock_status
FROM decoded WHERE sink_table = 'dim_products'
