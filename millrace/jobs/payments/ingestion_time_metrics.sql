SELECT date_trunc('hour', arrival_time) AS window_start, count(*) AS row_count, count(*) / 3600 AS rows_per_second,
    count(*) FILTER (status = 'error') AS error_count, last(amount ORDER BY arrival_time, payment_id) AS last_amount,
    [
        count(*) FILTER (amount < 10),
        count(*) FILTER (amount >= 10 AND amount < 100),
        count(*) FILTER (amount >= 100 AND amount < 1000),
        count(*) FILTER (amount >= 1000),
        count(*) FILTER (amount IS NULL)
    ] AS amount_histogram
FROM payments
GROUP BY 1
