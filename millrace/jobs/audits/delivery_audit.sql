WITH records AS (
    SELECT CASE WHEN regexp_full_match(body, '[0-9]{1,18}') THEN try_cast(body AS BIGINT) END AS id
    FROM topic_records
    WHERE topic = 'sequence-ids'
)
SELECT 'duplicate' AS finding, id AS first_id, id AS last_id, count(id) AS record_count
FROM records GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'gap', id + 1, next_id - 1, next_id - id - 1
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM records) WHERE next_id > id + 1
UNION ALL
SELECT 'delivered', min(id), max(id), count(id) FROM records
UNION ALL
SELECT 'unreadable', NULL, NULL, count(*) - count(id) FROM records
