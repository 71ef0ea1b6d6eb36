SELECT conv_id, turn, text,
    CASE WHEN coalesce(text, '') = '' THEN 'unknown'
        WHEN strlen(text) % 97 = 0 OR strlen(text) % 31 = 0 THEN 'uncertain'
        ELSE ['billing', 'technical', 'complaint'][strlen(text) % 3 + 1] END AS category
FROM conversations
WHERE role = 'user'
