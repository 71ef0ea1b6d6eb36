SELECT record_id, split_part(body, ',', 1) AS line_key,
    row_number() OVER (PARTITION BY line_key ORDER BY record_time, record_id) AS running_count,
    body || ',count=' || running_count AS line
FROM topic_records
WHERE topic = 'events-csv' AND body IS NOT NULL
