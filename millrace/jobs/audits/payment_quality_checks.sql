WITH days AS (
    SELECT arrival_time::DATE AS arrival_date, count(*) AS row_count,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (amount IS NULL) AS missing_amount,
        count(*) FILTER (replace(coalesce(currency, ''), ' ', '') = '') AS empty_currency,
        count(*) FILTER (geo.lat IS NULL OR geo.lon IS NULL) AS missing_location,
        count(*) - count(DISTINCT payment_id) AS duplicate
    FROM payments
    GROUP BY 1
)
SELECT arrival_date, rule, row_count, violations, violations * 100 > row_count AS failed
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (arrival_date, row_count)) INTO NAME rule VALUE violations)
