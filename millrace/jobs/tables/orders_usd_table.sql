WITH bought AS (
    SELECT o.*, user_name
    FROM order_stream o
    JOIN profile_versions v ON v.user_id = o.user_id AND v.update_time <= o.event_time
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, version_id DESC) = 1
        AND NOT is_deleted
)
SELECT order_id, user_id, user_name, rate, (amount::DECIMAL(28, 2) * rate)::DECIMAL(18, 2) AS amount_usd
FROM bought b
ASOF JOIN currency_rates r ON r.currency = b.currency AND r.update_time <= b.event_time
