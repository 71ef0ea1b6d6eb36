WITH marked AS (
    SELECT user_id, date_trunc('minute', event_time) AS window_start,
        max(event_time) OVER (ORDER BY arrival_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
            - INTERVAL 5 SECOND AS watermark
    FROM user_actions
)
SELECT window_start, user_id,
    count(*) FILTER ((watermark > window_start + INTERVAL 11 MINUTE) IS NOT TRUE) AS live_count,
    count(*) AS batch_count, batch_count - live_count AS delta
FROM marked
WHERE user_id IS NOT NULL AND window_start IS NOT NULL
GROUP BY window_start, user_id
HAVING delta <> 0
