WITH sales AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, product_id,
        count(*) AS order_count, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS gmv
    FROM (SELECT DISTINCT * FROM order_stream WHERE event_time IS NOT NULL)
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY product_id IS NULL, gmv DESC, product_id) AS rank,
    product_id, order_count, gmv,
    (sum(order_count) OVER (PARTITION BY window_start))::BIGINT AS window_orders,
    (sum(gmv) OVER (PARTITION BY window_start))::DECIMAL(18, 2) AS window_gmv
FROM sales
QUALIFY rank <= 3 AND product_id IS NOT NULL
