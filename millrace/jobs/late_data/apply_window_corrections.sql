WITH messages AS (
    SELECT record_time, record_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM topic_records
    WHERE topic = 'corrections'
), applied AS (
    SELECT try_strptime(body ->> 'window_start', '%Y-%m-%dT%H:%M:%SZ') AS moment,
        try_cast(body ->> 'delta' AS BIGINT) AS amendment
    FROM messages
    WHERE json_type(body, '$.correction_id') LIKE '%BIGINT' AND json_type(body, '$.delta') LIKE '%BIGINT'
        AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY body ->> 'correction_id' ORDER BY record_time, record_id) = 1
)
SELECT date_trunc('hour', moment) AS window_start, count(*) - count(amendment) AS base_count,
    count(amendment) AS correction_count, coalesce(sum(amendment), 0)::BIGINT AS delta,
    base_count + delta AS corrected_count
FROM (SELECT * FROM applied UNION ALL SELECT event_time, NULL FROM user_actions WHERE event_time IS NOT NULL)
GROUP BY 1
