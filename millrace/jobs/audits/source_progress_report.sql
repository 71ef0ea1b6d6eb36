WITH progress AS (
    SELECT source_partition, max(arrival_time) AS last_arrival, max(event_time) - INTERVAL 30 SECOND AS watermark
    FROM user_actions
    GROUP BY source_partition
), judged AS (
    SELECT *, watermark IS NULL OR last_arrival < max(last_arrival) OVER () - INTERVAL 1 MINUTE AS idle FROM progress
)
SELECT source_partition, last_arrival, watermark, min(watermark) FILTER (NOT idle) OVER () AS combined_watermark,
    CASE WHEN idle THEN 'idle' WHEN watermark > combined_watermark + INTERVAL 2 MINUTE THEN 'ahead' ELSE 'aligned' END
        AS state
FROM judged
