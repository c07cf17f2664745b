-- Registry listing with enabled state as 有効 or 無効.
SELECT CAST(list_position + 1 AS INTEGER) AS row_no, coalesce(name, '') AS name, coalesce(dataset, '') AS dataset,
       coalesce(table_prefix, '') AS table_prefix, coalesce(description, '') AS description,
       CASE WHEN enabled THEN '有効' ELSE '無効' END AS status
FROM site_registry
