SELECT export_id, first_value(export_id) OVER (twins ORDER BY downloaded_at, export_id) AS original_id,
       octet_length(content) AS size_bytes, count(*) OVER twins AS copies
FROM export_files WHERE octet_length(content) > 0
WINDOW twins AS (PARTITION BY user_id, content)
QUALIFY export_id <> original_id
