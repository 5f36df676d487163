-- Coded rows loaded or changed at or after 2025-01-01.
SELECT complaint_id, project_id, status_id, product_code, description, loaded_at, updated_at
FROM complaints WHERE loaded_at >= TIMESTAMP '2025-01-01 00:00:00' OR updated_at >= TIMESTAMP '2025-01-01 00:00:00'
