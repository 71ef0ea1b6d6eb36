SELECT product_id,
    coalesce((strlen(description) + 3) // 4, 0) AS token_count,
    CASE
        WHEN token_count NOT BETWEEN 1 AND 60000 THEN 'skipped'
        WHEN md5(description) LIKE '%00' THEN 'failed'
        ELSE 'ok'
    END AS outcome,
    if(outcome = 'ok', strpos('0123456789abcdef', md5(description)[1]) - 1, NULL) AS category
FROM product_vectors
