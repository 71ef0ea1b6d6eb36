WITH history AS (
    SELECT user_id, (count(*) FILTER (event_type = 'view'))::DOUBLE AS views,
        count(DISTINCT product_id)::DOUBLE AS unique_products,
        count(*) FILTER (event_type = 'click') / count(*) AS click_share
    FROM user_actions
    WHERE user_id IS NOT NULL AND event_time < '2026-03-09'
    GROUP BY user_id
)
SELECT user_id, h.views IS NULL AS cold_start,
    coalesce(h.views, (SELECT median(views) FROM history)) AS views,
    coalesce(h.unique_products, (SELECT median(unique_products) FROM history)) AS unique_products,
    coalesce(h.click_share, (SELECT median(click_share) FROM history)) AS click_share
FROM (SELECT DISTINCT user_id FROM user_actions WHERE user_id IS NOT NULL AND event_time >= '2026-03-09')
LEFT JOIN history h USING (user_id)
