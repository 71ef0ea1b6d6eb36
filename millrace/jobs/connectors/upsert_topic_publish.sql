SELECT user_id::VARCHAR AS msg_key, is_deleted AS is_tombstone,
    CASE WHEN NOT is_deleted
        THEN json_object('user_name', v.user_name, 'segment', v.segment, 'home_country', v.home_country)::VARCHAR
    END AS msg_value,
    if(is_deleted, NULL, v.user_name) AS user_name, if(is_deleted, NULL, v.segment) AS segment,
    if(is_deleted, NULL, v.home_country) AS home_country
FROM profile_versions v
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_time DESC, version_id DESC) = 1
