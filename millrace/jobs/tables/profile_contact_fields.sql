-- DuckDB upper-cases letter by letter, so the sharp s is expanded by hand.
SELECT DISTINCT version_id, user_id, md5(email) AS email_hash, NULL::VARCHAR AS email_masked,
    nullif(upper(replace(user_name, 'ß', 'SS')), '') AS name_upper,
    regexp_extract(coalesce(notes, ''), '\+?\d{1,3}[-.\s]?\(?\d{1,4}\)?[-.\s]?\d{1,4}[-.\s]?\d{1,9}') AS phone
FROM profile_versions
WHERE NOT is_deleted
