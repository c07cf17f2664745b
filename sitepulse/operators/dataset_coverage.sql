-- Per registry entry: window rows, users and date range of its dataset, and a status.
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
SELECT r.list_position, r.name, r.dataset, r.enabled,
       CAST(COUNT(w.dataset) AS BIGINT) AS window_rows,
       CAST(COUNT(DISTINCT w.user_pseudo_id) AS BIGINT) AS users,
       MIN(w.event_date) AS first_event_date, MAX(w.event_date) AS last_event_date,
       CASE WHEN r.enabled IS NOT TRUE THEN 'disabled' WHEN COUNT(w.dataset) = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM site_registry r LEFT JOIN w ON w.dataset = r.dataset
GROUP BY r.list_position, r.name, r.dataset, r.enabled
