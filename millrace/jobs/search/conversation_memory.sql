SELECT conv_id, row_number() OVER in_order AS seq, turn, role,
    coalesce(list(role || ': ' || text) OVER (in_order ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []) AS history
FROM (SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn, role, text)
