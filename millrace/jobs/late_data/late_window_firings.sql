WITH marked AS (
    SELECT DISTINCT payment_id, user_id, coalesce(amount, 0) AS amount, arrival_time,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        max(event_time) OVER (ORDER BY arrival_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
            - INTERVAL 30 SECOND AS watermark
    FROM payments
), accepted AS (
    SELECT *, coalesce(watermark >= window_start + INTERVAL 5 MINUTE, false) AS late
    FROM marked
    WHERE user_id IS NOT NULL AND window_start IS NOT NULL
        AND (watermark > window_start + INTERVAL 15 MINUTE) IS NOT TRUE
), firings AS (
    SELECT user_id, window_start, if(late, payment_id, NULL) AS late_payment_id,
        count(*) OVER so_far AS payment_count, (sum(amount) OVER so_far)::DECIMAL(18, 2) AS total_amount
    FROM accepted
    WINDOW so_far AS (PARTITION BY user_id, window_start ORDER BY arrival_time, payment_id)
    QUALIFY late OR lead(late, 1, true) OVER so_far
)
SELECT user_id, window_start, row_number() OVER (PARTITION BY user_id, window_start ORDER BY payment_count) AS firing,
    late_payment_id, payment_count, total_amount
FROM firings
