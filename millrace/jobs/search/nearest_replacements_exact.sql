WITH products AS (
    SELECT product_id, embedding::DOUBLE[] AS v, discontinued
    FROM product_vectors
    JOIN (
        SELECT product_id, arg_max(is_deleted, (update_time, version_id)) AS discontinued
        FROM product_versions
        GROUP BY product_id
    ) USING (product_id)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), scores AS (
    SELECT a.product_id, b.product_id AS neighbour_id, unnest(['cosine', 'dot_product', 'l2']) AS metric,
        round(unnest([list_cosine_similarity(a.v, b.v), list_dot_product(a.v, b.v), list_distance(a.v, b.v)]), 6) AS score
    FROM products a
    JOIN products b ON a.discontinued AND NOT b.discontinued
)
SELECT product_id, metric,
    row_number() OVER (PARTITION BY product_id, metric ORDER BY if(metric = 'l2', score, -score), neighbour_id) AS rank,
    neighbour_id, score
FROM scores
QUALIFY rank <= 5
