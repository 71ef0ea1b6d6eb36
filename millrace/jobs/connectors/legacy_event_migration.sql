WITH lines AS (
    SELECT record_id,
        regexp_extract(regexp_replace(body, '\s', '', 'g'), '^[uU](\d+),([^,]*),(\d+)$', ['who', 'what', 'millis']) AS f
    FROM topic_records
    WHERE topic = 'events-csv'
), typed AS (
    SELECT record_id, try_cast(f.who AS BIGINT) AS user_id, f.what AS event_type,
        epoch_ms(try_cast(f.millis AS BIGINT)) AS event_time
    FROM lines
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT e.*, if(is_deleted, NULL, user_name) AS user_name, if(is_deleted, NULL, segment) AS segment
FROM typed e
LEFT JOIN profile_versions v ON v.user_id = e.user_id AND v.update_time <= e.event_time
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY update_time DESC, version_id DESC) = 1
