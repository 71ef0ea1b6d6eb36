WITH running AS (
    SELECT *, count(*) OVER so_far AS n, sum(amount) OVER so_far AS spent
    FROM (SELECT DISTINCT payment_id, user_id, arrival_time, coalesce(amount, 0) AS amount FROM payments)
    WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_time, payment_id)
)
SELECT payment_id, if(n = 1, '+I', '+U') AS row_kind, user_id, n AS payment_count, spent::DECIMAL(18, 2) AS total
FROM running
UNION ALL
SELECT payment_id, '-U', user_id, n - 1, (spent - amount)::DECIMAL(18, 2) FROM running WHERE n > 1
