SELECT CASE WHEN amount > 5000 THEN 'high' WHEN amount > 1000 THEN 'medium' ELSE 'low' END AS route,
    payment_id, amount, if(amount > 1000, user_id, NULL) AS user_id, if(amount > 5000, merchant_id, NULL) AS merchant_id
FROM payments
