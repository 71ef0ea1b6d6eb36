WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, payment_id) AS place
    FROM (SELECT DISTINCT payment_id, user_id, event_time, amount, status FROM payments)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
), approvals AS (
    FROM numbered WHERE status = 'approved'
), declines AS (
    FROM numbered WHERE status = 'declined'
), paths AS (
    SELECT closing.payment_id, closing.user_id, count(*) AS decline_count, sum(taken.amount) AS declined
    FROM approvals closing
    JOIN approvals opening ON opening.user_id = closing.user_id
        AND opening.place < closing.place AND opening.event_time >= closing.event_time - INTERVAL 30 MINUTE
    JOIN declines earliest ON earliest.user_id = closing.user_id
        AND earliest.place BETWEEN opening.place AND closing.place
    JOIN declines latest ON latest.user_id = closing.user_id AND latest.place BETWEEN earliest.place AND closing.place
    JOIN declines taken ON taken.user_id = closing.user_id AND taken.place BETWEEN earliest.place AND latest.place
    GROUP BY closing.payment_id, closing.user_id, opening.place, earliest.place, latest.place
)
SELECT payment_id, user_id, count(*)::DECIMAL(38, 0) AS path_count, max(decline_count) AS most_declines,
    max(declined)::DECIMAL(18, 2) AS most_declined
FROM paths
GROUP BY ALL
