-- First value of the source, medium, age, gender and page_location parameters per window event.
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
SELECT s.list_position, s.dataset_name, s.dataset_description, w.event_timestamp, w.event_name, w.user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source, list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium, list_filter(event_params, lambda p: p.key = 'age')[1].value.string_value AS age,
       list_filter(event_params, lambda p: p.key = 'gender')[1].value.string_value AS gender, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location
FROM w JOIN s ON w.dataset = s.dataset
