WITH dated AS (
    SELECT user_id, amount, event_time::DATE AS day, min(event_time::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM (SELECT DISTINCT * FROM order_stream)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort_date
)
SELECT cohort_date, day - cohort_date AS day_offset, cohort_size, count(DISTINCT user_id) AS active_buyers,
    active_buyers / cohort_size AS retention, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM dated JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_size
