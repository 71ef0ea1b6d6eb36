SELECT strftime(hour_start, '%Y-%m-%d') AS event_date, strftime(hour_start, '%H') AS event_hour, count(*) AS row_count,
    sum(coalesce(amount, 0))::DECIMAL(18, 2) AS total_amount,
    max(max(event_time)) OVER () - INTERVAL 5 SECOND > hour_start + INTERVAL 2 HOUR AS committed
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM user_actions WHERE event_time IS NOT NULL)
GROUP BY hour_start
