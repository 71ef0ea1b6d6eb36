SELECT (user_id % 10000000 + 10000000) % 10000000 AS counter_key, count(*) AS hit_count,
    generate_series(1000, count(*), 1000) AS milestones
FROM user_actions
WHERE user_id IS NOT NULL
GROUP BY 1
