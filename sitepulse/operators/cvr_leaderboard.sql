-- Entries ranked by their latest displayed CVR, ties by list_position.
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
cv AS (
    SELECT s.list_position, s.dataset_name, s.dataset_description, w.period,
           CAST(COUNT(DISTINCT w.user_pseudo_id) AS BIGINT) AS active_users,
           CAST(COUNT(DISTINCT CASE WHEN w.event_name = 'purchase' THEN w.user_pseudo_id END) AS BIGINT) AS purchase_users,
           COUNT(DISTINCT CASE WHEN w.event_name = 'purchase' THEN w.user_pseudo_id END) / NULLIF(COUNT(DISTINCT w.user_pseudo_id), 0) AS cvr
    FROM w JOIN s ON w.dataset = s.dataset
    GROUP BY 1, 2, 3, 4
),
lt AS (
    SELECT cv.* FROM cv JOIN (SELECT list_position, max(period) AS mp FROM cv GROUP BY list_position) m
      ON cv.list_position = m.list_position AND cv.period = m.mp
),
ti AS (
    SELECT list_position, dataset_name, dataset_description, coalesce(cvr, 0.0) AS latest_cvr,
           active_users AS latest_users, purchase_users AS latest_conversions, period AS latest_period,
           CASE WHEN coalesce(cvr, 0.0) > 0.05 THEN 'High' WHEN coalesce(cvr, 0.0) < 0.02 THEN 'Low' ELSE 'Average' END AS performance_rank
    FROM lt
)
SELECT list_position, dataset_name, dataset_description,
       CAST(row_number() OVER (ORDER BY CAST((printf('%.2f', CASE WHEN (abs((latest_cvr) * 100) * 8) % 2 = 1 THEN (latest_cvr) * 100 + sign(latest_cvr) * 0.001 ELSE (latest_cvr) * 100 END) || '%')[:-2] AS DOUBLE) DESC, list_position) AS INTEGER) AS rank,
       (CASE WHEN (latest_cvr) IS NULL OR (latest_cvr) = 0 THEN '0.00%' ELSE (printf('%.2f', CASE WHEN (abs((latest_cvr) * 100) * 8) % 2 = 1 THEN (latest_cvr) * 100 + sign(latest_cvr) * 0.001 ELSE (latest_cvr) * 100 END) || '%') END) AS latest_cvr_display, latest_period, performance_rank
FROM ti
