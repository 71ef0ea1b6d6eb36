SELECT event_id, upper(event_type) AS event_type_upper, regexp_extract(user_agent, 'Chrome|Firefox|Safari') AS browser,
    props['region'] AS region, tags[1] AS first_tag, amount > 1000 AS is_large,
    strftime(event_time, '%Y-%m-%d-%H') AS hour_label,
    (epoch_us(arrival_time) - epoch_us(event_time)) // 1000 AS delay_ms
FROM user_actions
