WITH delays AS (
    SELECT stream, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000 AS delay
    FROM (
        SELECT 'user_actions' AS stream, arrival_time, event_time FROM user_actions
        UNION ALL SELECT 'login_events', arrival_time, event_time FROM login_events
        UNION ALL SELECT 'order_stream', arrival_time, event_time FROM order_stream
        UNION ALL SELECT 'payments', arrival_time, event_time FROM payments
        UNION ALL SELECT unnest(['user_actions', 'login_events', 'order_stream', 'payments']), NULL, NULL
    )
)
SELECT stream, count(delay) AS row_count, quantile_cont(delay, 0.99) AS p99_ms, quantile_cont(delay, 0.999) AS p999_ms,
    max(delay) AS max_ms, 1.5 * p99_ms AS suggested_bound_ms
FROM delays
GROUP BY stream
