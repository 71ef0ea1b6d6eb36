SELECT coalesce(regexp_extract(user_agent, 'Chrome|Firefox|Safari'), '') AS browser, tag,
    count(*) AS use_count, median(amount::DOUBLE) AS median_amount
FROM (SELECT user_agent, amount, unnest(tags) AS tag FROM user_actions)
WHERE tag IS NOT NULL
GROUP BY ALL
