-- Window events of every enabled entry, tagged with the entry.
WITH w AS (
    SELECT e.*, strftime(strptime(e.event_date, '%Y%m%d'), '%Y-%m') AS period
    FROM ga_events e
    WHERE regexp_full_match(e.table_suffix, '[0-9]{8}')
      AND try_strptime(e.table_suffix, '%Y%m%d') IS NOT NULL
      AND e.table_suffix BETWEEN '20240315' AND '20250315'
),
s AS (
    SELECT list_position, name AS dataset_name, description AS dataset_description, dataset
    FROM site_registry WHERE enabled
)
SELECT s.list_position, s.dataset_name, s.dataset_description, w.dataset, w.table_suffix, w.event_date,
       w.event_timestamp, w.event_name, w.user_pseudo_id, w.event_params, w.traffic_source, w.device, w.geo
FROM w JOIN s ON w.dataset = s.dataset
