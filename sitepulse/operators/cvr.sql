-- Monthly conversion rate per enabled registry entry (window 2024-03-15..2025-03-15).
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
c AS (
    SELECT s.list_position, s.dataset_name, s.dataset_description, w.period,
           CAST(COUNT(DISTINCT w.user_pseudo_id) AS BIGINT) AS active_users,
           CAST(COUNT(DISTINCT CASE WHEN w.event_name = 'purchase' THEN w.user_pseudo_id END) AS BIGINT) AS purchase_users
    FROM w JOIN s ON w.dataset = s.dataset
    GROUP BY 1, 2, 3, 4
)
SELECT *, purchase_users / NULLIF(active_users, 0) AS cvr FROM c
