-- Rows that cannot be placed in a shard or period, with the first reason.
WITH x AS (
    SELECT dataset, table_suffix, event_date, event_timestamp, event_name, user_pseudo_id,
           CASE WHEN regexp_full_match(table_suffix, '[0-9]{8}') THEN try_strptime(table_suffix, '%Y%m%d')
                WHEN regexp_full_match(table_suffix, 'intraday_[0-9]{8}') THEN try_strptime(substr(table_suffix, 10), '%Y%m%d') END AS sd,
           CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN try_strptime(event_date, '%Y%m%d') END AS ed
    FROM ga_events
)
SELECT dataset, table_suffix, event_date, event_timestamp, event_name, user_pseudo_id,
       CASE WHEN sd IS NULL THEN 'bad_suffix' WHEN ed IS NULL THEN 'bad_event_date'
            WHEN ed > sd THEN 'date_after_shard' WHEN event_name IS NULL THEN 'null_event_name' END AS reason
FROM x
WHERE sd IS NULL OR ed IS NULL OR ed > sd OR event_name IS NULL
