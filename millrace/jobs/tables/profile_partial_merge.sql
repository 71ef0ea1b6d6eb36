WITH remaining AS (
    SELECT *, (update_time, version_id) AS stamp
    FROM profile_versions
    QUALIFY NOT bool_or(is_deleted) OVER (PARTITION BY user_id ORDER BY update_time DESC, version_id DESC)
)
SELECT user_id, arg_max(user_name, stamp) AS user_name, arg_max(email, stamp) AS email,
    arg_max(segment, stamp) AS segment, arg_max(home_country, stamp) AS home_country,
    arg_max(address.city, stamp) AS city, max(update_time) AS update_time
FROM remaining
GROUP BY user_id
