SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    window_start + INTERVAL 899999 MILLISECOND AS window_time,
    count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT *, unnest([0, 5, 10]) AS back FROM order_stream WHERE event_time IS NOT NULL)
GROUP BY 1
