SELECT tag, count(*) AS use_count, count(DISTINCT user_id) AS user_count
FROM (SELECT user_id, unnest(tags) AS tag FROM user_actions)
WHERE tag IS NOT NULL
GROUP BY tag
