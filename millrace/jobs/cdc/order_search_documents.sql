WITH latest AS (
    SELECT if(starts_with(source_table, 'public.orders'), 'public.orders', source_table) AS source, row_id,
        CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY source, row_id ORDER BY lsn DESC) = 1 AND op <> 'd'
), typed AS MATERIALIZED (
    SELECT source, row_id,
        if(json_type(image, 'status') = 'VARCHAR', image ->> 'status', NULL) AS status,
        if(json_type(image, 'name') = 'VARCHAR', image ->> 'name', NULL) AS name,
        if(json_type(image, 'customer_id') LIKE '%BIGINT', try_cast(image ->> 'customer_id' AS BIGINT), NULL) AS customer,
        if(json_type(image, 'order_id') LIKE '%BIGINT', try_cast(image ->> 'order_id' AS BIGINT), NULL) AS parent,
        if(json_type(image, 'product_id') LIKE '%BIGINT', try_cast(image ->> 'product_id' AS BIGINT), NULL) AS product,
        if(json_type(image, 'quantity') LIKE '%BIGINT', try_cast(image ->> 'quantity' AS BIGINT), NULL) AS quantity
    FROM latest
), items AS (
    SELECT i.parent, list(i.row_id ORDER BY i.row_id) AS ids, list(i.quantity ORDER BY i.row_id) AS quantities,
        list(p.name ORDER BY i.row_id) AS names
    FROM typed i LEFT JOIN typed p ON p.source = 'public.products' AND p.row_id = i.product
    WHERE i.source = 'public.order_items'
    GROUP BY i.parent
)
SELECT o.row_id AS order_id, o.status, o.customer AS customer_id, c.name AS customer_name,
    coalesce(ids, []) AS item_ids, coalesce(quantities, []) AS quantities, coalesce(names, []) AS product_names
FROM typed o
LEFT JOIN typed c ON c.source = 'public.customers' AND c.row_id = o.customer
LEFT JOIN items ON items.parent = o.row_id
WHERE o.source = 'public.orders'
