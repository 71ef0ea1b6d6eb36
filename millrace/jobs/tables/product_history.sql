SELECT version_id, product_id, product_name, category, price, update_time AS valid_from,
    lead(update_time) OVER (PARTITION BY product_id ORDER BY update_time, version_id) AS valid_to
FROM (SELECT DISTINCT * FROM product_versions)
QUALIFY NOT is_deleted AND (valid_to IS NULL OR valid_to > valid_from)
