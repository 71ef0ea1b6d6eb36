WITH profiles AS (
    SELECT * FROM profile_versions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_time DESC, version_id DESC) = 1
        AND NOT is_deleted
), products AS (
    SELECT *, lead(update_time, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY product_id ORDER BY update_time, version_id) AS valid_to
    FROM product_versions
)
SELECT event_id, a.user_id, a.product_id, event_time, segment, home_country, category, price, c.product_name
FROM user_actions a
LEFT JOIN profiles u ON u.user_id = a.user_id
LEFT JOIN product_vectors c ON c.product_id = a.product_id
LEFT JOIN products p ON p.product_id = a.product_id AND NOT p.is_deleted
    AND a.event_time >= p.update_time AND a.event_time < p.valid_to
