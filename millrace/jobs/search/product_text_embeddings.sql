WITH listed AS (
    SELECT product_id, regexp_extract_all(coalesce(description, ''), '[A-Za-z0-9]+') AS words FROM product_vectors
), components AS (
    SELECT product_id, i, sum(('0x' || digest[i])::INTEGER - 7.5)::DOUBLE AS x
    FROM (SELECT *, unnest(range(1, 33)) AS i FROM (SELECT product_id, md5(lower(unnest(words))) AS digest FROM listed))
    GROUP BY ALL
), vectors AS (
    SELECT product_id, list(x ORDER BY i) AS v, sqrt(sum(x * x)) AS size FROM components GROUP BY product_id
)
SELECT product_id, len(words) AS word_count, if(size > 0, [x / size FOR x IN v], NULL) AS text_embedding
FROM listed
LEFT JOIN vectors USING (product_id)
