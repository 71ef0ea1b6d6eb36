WITH placed AS (
    SELECT DISTINCT order_id, event_time, amount, unnest(['day', 'week']) AS period,
        unnest([date_trunc('day', event_time), date_trunc('week', event_time)])::TIMESTAMP AS window_start
    FROM order_stream
    WHERE event_time IS NOT NULL
), windows AS (
    SELECT period, window_start,
        window_start + to_minutes(unnest(if(period = 'day', range(1, 1441), range(60, 10081, 60)))) AS window_end
    FROM (SELECT DISTINCT period, window_start FROM placed)
)
SELECT period, window_start, window_end, count(*) AS order_count, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS revenue
FROM windows
JOIN placed USING (period, window_start)
WHERE event_time < window_end
GROUP BY ALL
