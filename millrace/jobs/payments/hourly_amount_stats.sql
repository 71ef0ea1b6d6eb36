WITH weighted AS (
    SELECT *, date_trunc('hour', event_time) AS window_start,
        exp(-0.1 * (row_number() OVER (PARTITION BY user_id, window_start ORDER BY event_time, payment_id) - 1)) AS weight
    FROM (SELECT DISTINCT payment_id, user_id, event_time, amount FROM payments)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
)
SELECT user_id, window_start, count(*) AS payment_count, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
    quantile_cont(amount::DOUBLE, 0.5) AS median_amount, quantile_cont(amount::DOUBLE, 0.99) AS p99_amount,
    sum(weight * amount) / sum(weight) AS decayed_mean,
    (sum(sum(amount)) OVER (PARTITION BY user_id ORDER BY window_start))::DECIMAL(18, 2) AS running_total
FROM weighted
GROUP BY user_id, window_start
