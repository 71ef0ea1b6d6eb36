WITH large AS (
    SELECT DISTINCT payment_id, user_id, merchant_id, event_time, radians(geo.lat) AS lat, radians(geo.lon) AS lon
    FROM payments
    WHERE amount >= 1000 AND geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180
)
SELECT a.payment_id AS first_payment_id, b.payment_id AS second_payment_id, a.merchant_id,
    a.user_id AS first_user_id, b.user_id AS second_user_id,
    6371 * acos(greatest(-1, least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))))
        AS distance_km
FROM large a
JOIN large b ON a.merchant_id = b.merchant_id AND a.user_id <> b.user_id
    AND (b.event_time, b.payment_id) > (a.event_time, a.payment_id)
    AND b.event_time <= a.event_time + INTERVAL 5 MINUTE
WHERE distance_km > 1000
