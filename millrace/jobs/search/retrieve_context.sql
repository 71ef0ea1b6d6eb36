WITH questions AS (
    SELECT DISTINCT conv_id, turn, text FROM conversations WHERE role = 'user'
), words AS (
    SELECT text_id, md5(lower(word)) AS digest, count(*) AS n
    FROM (
        SELECT md5(text) AS text_id, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word
        FROM (SELECT text FROM questions UNION SELECT text FROM documents)
    )
    GROUP BY ALL
), vectors AS (
    SELECT text_id, list(x ORDER BY i) AS v
    FROM (
        SELECT text_id, i, sum(n * (('0x' || digest[i])::INTEGER - 7.5::DOUBLE)) AS x
        FROM (SELECT *, unnest(range(1, 33)) AS i FROM words)
        GROUP BY ALL
    )
    GROUP BY text_id
    HAVING bool_or(x <> 0)
), matches AS (
    SELECT q.text_id, doc_id, round(list_cosine_similarity(q.v, d.v), 6) AS similarity,
        row_number() OVER (PARTITION BY q.text_id ORDER BY similarity DESC, doc_id) AS rank
    FROM (SELECT * FROM vectors WHERE text_id IN (SELECT md5(text) FROM questions)) q,
        (SELECT doc_id, v FROM documents JOIN vectors ON text_id = md5(text)) d
    QUALIFY rank <= 5
)
SELECT conv_id, turn, text AS question, rank, doc_id, similarity FROM questions JOIN matches ON text_id = md5(text)
