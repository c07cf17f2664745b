-- Per exported dataset: counts of raw-data defects and registry status.
WITH f AS (
    SELECT dataset,
           CASE WHEN regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL THEN 1 ELSE 0 END AS daily,
           CASE WHEN regexp_full_match(table_suffix, 'intraday_[0-9]{8}') AND try_strptime(substr(table_suffix, 10), '%Y%m%d') IS NOT NULL THEN 1 ELSE 0 END AS intraday,
           CASE WHEN regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL AND event_date <> table_suffix THEN 1 ELSE 0 END AS late,
           CASE WHEN user_pseudo_id IS NULL THEN 1 ELSE 0 END AS null_user,
           CASE WHEN event_params IS NULL THEN 1 ELSE 0 END AS null_params,
           CASE WHEN len(event_params) = 0 THEN 1 ELSE 0 END AS empty_params,
           CASE WHEN len(list_distinct(list_transform(event_params, lambda p: p.key))) < len(event_params) THEN 1 ELSE 0 END AS repeated_key
    FROM ga_events
),
d AS (
    SELECT dataset, SUM(c - 1) AS duplicate_rows FROM (
        SELECT dataset, COUNT(*) AS c FROM ga_events
        GROUP BY dataset, table_suffix, event_date, event_timestamp, event_name, user_pseudo_id, event_params, traffic_source, device, geo
    ) GROUP BY dataset
),
r AS (SELECT dataset, bool_or(coalesce(enabled, false)) AS enabled FROM site_registry GROUP BY dataset),
a AS (
    SELECT dataset, COUNT(*) AS total_rows, SUM(daily) AS daily_rows, SUM(intraday) AS intraday_rows, SUM(late) AS late_rows,
           SUM(null_user) AS null_user_rows, SUM(null_params) AS null_params_rows, SUM(empty_params) AS empty_params_rows,
           SUM(repeated_key) AS repeated_key_rows
    FROM f GROUP BY dataset
)
SELECT a.dataset, CAST(total_rows AS BIGINT) AS total_rows, CAST(daily_rows AS BIGINT) AS daily_rows,
       CAST(intraday_rows AS BIGINT) AS intraday_rows, CAST(total_rows - daily_rows - intraday_rows AS BIGINT) AS other_suffix_rows,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(null_user_rows AS BIGINT) AS null_user_rows,
       CAST(null_params_rows AS BIGINT) AS null_params_rows, CAST(empty_params_rows AS BIGINT) AS empty_params_rows,
       CAST(repeated_key_rows AS BIGINT) AS repeated_key_rows, CAST(d.duplicate_rows AS BIGINT) AS duplicate_rows,
       r.dataset IS NOT NULL AS registered, coalesce(r.enabled, false) AS enabled
FROM a JOIN d ON a.dataset = d.dataset LEFT JOIN r ON a.dataset = r.dataset
