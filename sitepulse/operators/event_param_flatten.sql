-- One row per window event parameter of enabled entries, with its 0-based position.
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
x AS (
    SELECT dataset, period, event_timestamp, event_name, user_pseudo_id,
           generate_subscripts(event_params, 1) - 1 AS param_index, unnest(event_params) AS p
    FROM w
)
SELECT s.list_position, s.dataset_name, s.dataset_description, x.period, x.event_timestamp, x.event_name,
       x.user_pseudo_id, CAST(x.param_index AS INTEGER) AS param_index, x.p.key AS key,
       x.p.value.string_value AS string_value, x.p.value.int_value AS int_value
FROM x JOIN s ON x.dataset = s.dataset
