SELECT *, (epoch_us(TIMESTAMP '2026-03-12') - epoch_us(last_update)) / 1e6 AS lag_seconds,
    (lag_seconds <= 2 * target_seconds) IS NOT TRUE AS is_stale
FROM (
    SELECT 'user_actions' AS table_name, 10::BIGINT AS target_seconds, max(event_time) AS last_update FROM user_actions
    UNION ALL SELECT 'order_stream', 30, max(event_time) FROM order_stream
    UNION ALL SELECT 'stock_ticks', 60, max(event_time) FROM stock_ticks
    UNION ALL SELECT 'product_versions', 300, max(update_time) FROM product_versions
    UNION ALL SELECT 'currency_rates', 3600, max(update_time) FROM currency_rates
)
