WITH valued AS (
    SELECT user_id, product_id, coalesce(round(amount::DECIMAL(20, 2) * rate, 2), 0) AS dollars
    FROM (SELECT DISTINCT * FROM order_stream) o
    ASOF LEFT JOIN (SELECT DISTINCT * FROM currency_rates) r ON o.currency = r.currency AND event_time >= update_time
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, product_id, count(*) AS order_count, count(*) / sum(count(*)) OVER buyer AS affinity,
    sum(sum(dollars)) OVER buyer AS lifetime_value
FROM valued
GROUP BY user_id, product_id
WINDOW buyer AS (PARTITION BY user_id)
