SELECT order_id, user_id, o.product_id, quantity, event_time, event_time::DATE AS order_date,
    product_name, category, price, (quantity * price)::DECIMAL(18, 2) AS total
FROM order_stream o
JOIN product_versions v ON v.product_id = o.product_id AND v.update_time <= o.event_time
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, version_id DESC) = 1 AND NOT is_deleted
