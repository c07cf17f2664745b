-- Users, purchasers, CVR and share by age, gender and device per entry and month.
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
),
st AS (
    SELECT dataset, period, user_pseudo_id, has_purchase, 'age' AS demographic_type, age AS demographic_value FROM prof
    UNION ALL
    SELECT dataset, period, user_pseudo_id, has_purchase, 'gender' AS demographic_type, gender AS demographic_value FROM prof
    UNION ALL
    SELECT dataset, period, user_pseudo_id, has_purchase, 'device' AS demographic_type, device_category AS demographic_value FROM prof
),
agg AS (
    SELECT dataset, period, demographic_type, demographic_value,
           CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS total_users,
           CAST(SUM(has_purchase) AS BIGINT) AS purchase_users
    FROM st WHERE demographic_value IS NOT NULL
    GROUP BY ALL
)
SELECT s.list_position, s.dataset_name, s.dataset_description, a.period, a.demographic_type, a.demographic_value,
       a.total_users, a.purchase_users,
       a.purchase_users / NULLIF(a.total_users, 0) AS cvr,
       a.total_users / NULLIF(SUM(a.total_users) OVER (PARTITION BY a.dataset, a.period, a.demographic_type), 0) AS percentage
FROM agg a JOIN s ON a.dataset = s.dataset
