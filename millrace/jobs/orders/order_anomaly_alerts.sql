WITH placed AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(DISTINCT order_id) AS n
    FROM order_stream
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT b.minute_start + INTERVAL 1 MINUTE AS minute_start, 'order_drop' AS alert_type,
    coalesce(o.n, 0) AS observed, b.n AS baseline
FROM placed b
LEFT JOIN placed o ON o.minute_start = b.minute_start + INTERVAL 1 MINUTE
WHERE observed < b.n / 2 AND b.minute_start < (SELECT max(minute_start) FROM placed)
UNION ALL
SELECT date_trunc('minute', event_time), 'error_rate',
    count(DISTINCT payment_id) FILTER (status = 'error') AS errors, count(DISTINCT payment_id) AS n
FROM payments
WHERE event_time IS NOT NULL
GROUP BY 1
HAVING errors * 100 > n
