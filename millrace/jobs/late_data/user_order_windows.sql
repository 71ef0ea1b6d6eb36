WITH marked AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        max(event_time) OVER (ORDER BY arrival_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
            - INTERVAL 2 MINUTE AS watermark
    FROM order_stream
)
SELECT user_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT order_id) AS order_count
FROM marked
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (watermark > window_end + INTERVAL 15 MINUTE) IS NOT TRUE
GROUP BY ALL
