WITH days AS (
    SELECT DISTINCT update_time::DATE AS snapshot_date FROM product_versions WHERE update_time >= '2026-03-02'
), snapshots AS (
    SELECT snapshot_date, product_id,
        arg_max(v, (update_time, version_id)) AS new,
        arg_max(v, (update_time, version_id)) FILTER (update_time < snapshot_date) AS old
    FROM days
    JOIN product_versions v ON v.update_time::DATE <= snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, product_id,
    CASE WHEN new.is_deleted THEN 'delete' WHEN NOT old.is_deleted THEN 'update' ELSE 'insert' END AS change_type,
    if(new.is_deleted, old.version_id, new.version_id) AS version_id, if(new.is_deleted, old.price, new.price) AS price
FROM snapshots
WHERE new.version_id IS DISTINCT FROM old.version_id AND (NOT new.is_deleted OR NOT old.is_deleted)
