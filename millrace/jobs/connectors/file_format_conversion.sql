SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, version_id, user_id, user_name, notes,
    address.city AS city, is_deleted, update_time
FROM profile_versions
