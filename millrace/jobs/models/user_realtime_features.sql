SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) FILTER (event_type = 'view') AS views_5min, count(DISTINCT product_id) AS unique_products_5min,
    count(*) FILTER (event_type = 'click') / count(*) AS ctr_5min, max(event_time) AS last_seen,
    coalesce(list(product_id ORDER BY product_id) FILTER (product_id IS NOT NULL), []) AS recent_products
FROM user_actions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
