WITH at_home AS (
    SELECT order_id, o.user_id, event_time, coalesce(amount, 0) AS amount, shipping_country,
        CASE WHEN NOT is_deleted THEN home_country END AS home_country
    FROM order_stream o
    LEFT JOIN profile_versions v ON v.user_id = o.user_id AND v.update_time <= o.event_time
    WHERE o.user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, version_id DESC) = 1
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, order_id) AS pause
    FROM at_home
), eras AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 90 DAY) OVER (PARTITION BY user_id ORDER BY event_time, order_id) AS era
    FROM paused
), totals AS (
    SELECT *, count(*) OVER so_far AS total_orders, (sum(amount) OVER so_far)::DECIMAL(18, 2) AS total_gmv
    FROM eras
    WINDOW so_far AS (PARTITION BY user_id, era ORDER BY event_time, order_id)
)
SELECT order_id, user_id, event_time, total_orders, total_gmv,
    if(pause < INTERVAL 5 SECOND, 3, 0)
        + if(total_orders > 1 AND amount * (total_orders - 1) > 10 * (total_gmv - amount), 4, 0)
        + if(shipping_country IS NOT NULL AND shipping_country IS DISTINCT FROM home_country, 2, 0) AS score_tenths,
    score_tenths > 7 AS fraud_alert, coalesce(pause < INTERVAL 1 SECOND, false) AS velocity_anomaly
FROM totals
