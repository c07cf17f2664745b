-- Enabled registry entries.
SELECT list_position, name, dataset, table_prefix, description FROM site_registry WHERE enabled
