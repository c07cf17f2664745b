-- Users whose first acquisition medium contains lower-case 'cpm'.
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
),
acq AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS first_acquisition_timestamp, med AS first_medium
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, user_pseudo_id ORDER BY event_timestamp, med NULLS FIRST) AS rn
        FROM (
            SELECT dataset, user_pseudo_id, event_timestamp, list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS med
            FROM w WHERE event_name IN ('first_visit', 'first_open') AND user_pseudo_id IS NOT NULL
        )
    ) WHERE rn = 1
)
SELECT s.list_position, s.dataset_name, s.dataset_description, a.user_pseudo_id,
       a.first_medium, a.first_acquisition_timestamp
FROM acq a JOIN s ON a.dataset = s.dataset
WHERE a.first_medium LIKE '%cpm%'
