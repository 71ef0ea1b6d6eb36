WITH changes AS (
    SELECT row_id, lsn, arrival_time, op, CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image,
        ['amount', 'created_at', 'currency', 'customer_id', 'metadata', 'status'] AS names
    FROM db_changes
    WHERE starts_with(source_table, 'public.orders')
        AND row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
), typed AS (
    SELECT *, [
        CASE WHEN name IN ('currency', 'metadata', 'status') THEN if(json_type(image, name) = 'VARCHAR', image ->> name, NULL)
            WHEN json_type(image, name) LIKE '%BIGINT' THEN try_cast(image ->> name AS BIGINT)::VARCHAR END
        FOR name IN names
    ] AS fields
    FROM changes
), blue AS (
    FROM typed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrival_time DESC, lsn DESC) = 1 AND op <> 'd'
), green AS (
    FROM typed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lsn DESC) = 1 AND op <> 'd'
), compared AS (
    SELECT row_id, b.lsn AS blue_lsn, g.lsn AS green_lsn,
        [b.names[n] FOR n IN range(1, 7) IF b.lsn + g.lsn IS NOT NULL AND b.fields[n] IS DISTINCT FROM g.fields[n]] AS changed
    FROM blue b FULL JOIN green g USING (row_id)
)
SELECT row_id,
    CASE WHEN green_lsn IS NULL THEN 'only_blue' WHEN blue_lsn IS NULL THEN 'only_green'
        WHEN len(changed) > 0 THEN 'changed' ELSE 'same' END AS finding,
    changed AS changed_columns, blue_lsn, green_lsn
FROM compared
