WITH products AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id, update_time ORDER BY version_id DESC) = 1
)
SELECT user_id, category, count(*) AS action_count
FROM (SELECT * FROM user_actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL) a
ASOF JOIN products p ON p.product_id = a.product_id AND p.update_time <= a.event_time
WHERE NOT is_deleted
GROUP BY ALL
