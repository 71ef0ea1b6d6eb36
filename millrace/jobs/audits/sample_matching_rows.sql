SELECT *, count(*) OVER () AS matched_count
FROM (SELECT DISTINCT payment_id, user_id, amount, currency FROM payments)
WHERE amount > 100 AND currency IN ('USD', 'EUR')
ORDER BY md5(payment_id::VARCHAR)
LIMIT 100
