-- Daily-shard rows with a suffix date in 2024-03-15..2025-03-15, with shard_date.
SELECT e.*, CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS shard_date
FROM ga_events e
WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL AND table_suffix BETWEEN '20240315' AND '20250315'
