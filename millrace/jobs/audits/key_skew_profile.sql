WITH counts AS (
    SELECT key_name, key_value, count(*) AS row_count
    FROM (
        SELECT unnest(['user_id', 'product_id', 'ip', 'source_partition']) AS key_name,
            unnest([user_id::VARCHAR, product_id::VARCHAR, ip, source_partition::VARCHAR]) AS key_value
        FROM user_actions
    )
    GROUP BY ALL
)
SELECT key_name, row_number() OVER (by_key ORDER BY row_count DESC, key_value NULLS FIRST) AS rank, key_value, row_count,
    row_count / sum(row_count) OVER by_key AS share, count(*) OVER by_key AS distinct_values,
    stddev_pop(row_count) OVER by_key / avg(row_count) OVER by_key AS variation, variation > 0.5 AS is_skewed
FROM counts
WINDOW by_key AS (PARTITION BY key_name)
QUALIFY rank <= 10
