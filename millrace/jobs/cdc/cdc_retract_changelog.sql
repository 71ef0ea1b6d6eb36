WITH changes AS (
    SELECT DISTINCT lsn, source_table, row_id, op,
        CASE WHEN try(json_type(before_row)) = 'OBJECT' THEN before_row END AS given_image,
        CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS image
    FROM db_changes
    WHERE row_id IS NOT NULL AND (op = 'd' OR op IN ('r', 'c', 'u') AND image IS NOT NULL)
), completed AS (
    SELECT *, coalesce(
        given_image, lag(if(op = 'd', NULL, image)) OVER (PARTITION BY source_table, row_id ORDER BY lsn)
    ) AS old_image
    FROM changes
)
SELECT lsn, if(op = 'd', '-D', '-U') AS row_kind, source_table, row_id, old_image AS image
FROM completed WHERE op IN ('u', 'd') AND old_image IS NOT NULL
UNION ALL
SELECT lsn, if(op = 'u' AND old_image IS NOT NULL, '+U', '+I'), source_table, row_id, image
FROM completed WHERE op <> 'd'
