-- Greatest age, gender, city and device per entry, month and user over events with parameters.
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
prof AS (
    SELECT dataset, period, user_pseudo_id,
           MAX(list_max(list_transform(list_filter(event_params, lambda p: p.key = 'age'), lambda p: p.value.string_value))) AS age,
           MAX(list_max(list_transform(list_filter(event_params, lambda p: p.key = 'gender'), lambda p: p.value.string_value))) AS gender,
           MAX(geo.city) AS city,
           MAX(device.category) AS device_category,
           CAST(MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase
    FROM w WHERE len(event_params) > 0
    GROUP BY dataset, period, user_pseudo_id
)
SELECT s.list_position, s.dataset_name, s.dataset_description, prof.period, prof.user_pseudo_id,
       prof.age, prof.gender, prof.city, prof.device_category, prof.has_purchase
FROM prof JOIN s ON prof.dataset = s.dataset
