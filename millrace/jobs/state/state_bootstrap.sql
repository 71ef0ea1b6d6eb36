SELECT user_id, count(*) FILTER (arrival_time < '2026-03-09') AS history_transactions,
    count(*) AS total_transactions, max(event_time) AS last_seen_at
FROM payments
WHERE user_id IS NOT NULL
GROUP BY user_id
