WITH marked AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        max(event_time) OVER (ORDER BY arrival_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
            - INTERVAL 30 SECOND AS watermark
    FROM order_stream
), priced AS (
    SELECT window_start, category, coalesce(quantity * price, 0) AS total,
        coalesce(watermark >= window_start + INTERVAL 1 MINUTE, false) AS late,
        coalesce(watermark > window_start + INTERVAL 11 MINUTE, false) AS archived
    FROM marked o
    JOIN product_versions v ON v.product_id = o.product_id AND v.update_time <= o.event_time
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, version_id DESC) = 1
        AND NOT is_deleted
)
SELECT window_start, category, count(*) FILTER (NOT archived) AS order_count,
    coalesce(sum(total) FILTER (NOT archived), 0)::DECIMAL(18, 2) AS gmv,
    count(*) FILTER (late AND NOT archived) AS late_count, count(*) FILTER (archived) AS archived_count
FROM priced
GROUP BY ALL
