WITH active AS (
    SELECT merchant_id, date_trunc('hour', event_time) AS hour_start, max(event_time) AS newest
    FROM payments
    WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_id, hour_start + INTERVAL 1 HOUR AS silent_since, silent_since + INTERVAL 12 HOUR AS alert_time
FROM active
QUALIFY alert_time <= max(newest) OVER ()
    AND (lead(hour_start) OVER (PARTITION BY merchant_id ORDER BY hour_start) < alert_time) IS NOT TRUE
