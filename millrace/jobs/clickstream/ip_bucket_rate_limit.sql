SELECT ('0x' || left(md5(ip), 8))::BIGINT % 1000000 AS bucket, date_trunc('minute', event_time) AS window_start,
    count(*) AS request_count
FROM user_actions
WHERE ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING request_count > 10
