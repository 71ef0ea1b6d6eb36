WITH offered AS (
    SELECT DISTINCT payment_id, merchant_id, event_time, amount,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, unnest(range(30, 301, 30)) AS seconds_in
    FROM payments
    WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT merchant_id, window_start, window_start + to_seconds(seconds_in) AS fire_time, seconds_in = 300 AS is_final,
    count(*) AS payment_count, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS total_amount
FROM offered
WHERE event_time < fire_time
GROUP BY ALL
HAVING is_final OR max(event_time) >= fire_time - INTERVAL 30 SECOND
