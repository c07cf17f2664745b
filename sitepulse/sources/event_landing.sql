-- Rows landed per dataset, shard day and origin: daily shards, intraday only for days without one.
WITH d AS (
    SELECT dataset, CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS shard_date FROM ga_events WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL
),
i AS (
    SELECT dataset, CAST(try_strptime(substr(table_suffix, 10), '%Y%m%d') AS DATE) AS shard_date FROM ga_events
    WHERE regexp_full_match(table_suffix, 'intraday_[0-9]{8}') AND try_strptime(substr(table_suffix, 10), '%Y%m%d') IS NOT NULL
)
SELECT dataset, shard_date, 'daily' AS origin, CAST(COUNT(*) AS BIGINT) AS rows FROM d GROUP BY 1, 2
UNION ALL
SELECT dataset, shard_date, 'intraday', CAST(COUNT(*) AS BIGINT) FROM i
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.dataset = i.dataset AND d.shard_date = i.shard_date)
GROUP BY 1, 2
