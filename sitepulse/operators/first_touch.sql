-- Earliest window event per entry and user, source/medium falling back to traffic_source.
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
ft AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS first_event_timestamp, src AS first_source, med AS first_medium
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, user_pseudo_id
                                     ORDER BY event_timestamp, src NULLS FIRST, med NULLS FIRST) AS rn
        FROM (
            SELECT dataset, user_pseudo_id, event_timestamp,
                   coalesce(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value, traffic_source.source) AS src,
                   coalesce(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value, traffic_source.medium) AS med
            FROM w WHERE user_pseudo_id IS NOT NULL
        )
    ) WHERE rn = 1
)
SELECT s.list_position, s.dataset_name, s.dataset_description, ft.user_pseudo_id,
       ft.first_event_timestamp, ft.first_source, ft.first_medium
FROM ft JOIN s ON ft.dataset = s.dataset
