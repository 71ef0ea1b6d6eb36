SELECT event_time::DATE AS order_date, count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT DISTINCT * FROM order_stream WHERE event_time IS NOT NULL)
GROUP BY ALL
