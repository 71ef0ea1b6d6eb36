SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
