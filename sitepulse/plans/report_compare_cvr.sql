-- Cross-site CVR comparison rows with the no-ads CVR.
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
acq AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS first_acquisition_timestamp, med AS first_medium
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, user_pseudo_id ORDER BY event_timestamp, med NULLS FIRST) AS rn
        FROM (
            SELECT dataset, user_pseudo_id, event_timestamp, list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS med
            FROM w WHERE event_name IN ('first_visit', 'first_open') AND user_pseudo_id IS NOT NULL
        )
    ) WHERE rn = 1
),
r AS (
    SELECT w.* FROM w
    WHERE NOT EXISTS (
        SELECT 1 FROM acq a
        WHERE a.dataset = w.dataset AND a.user_pseudo_id = w.user_pseudo_id AND a.first_medium LIKE '%cpm%'
    )
),
na AS (
    SELECT s.list_position, r.period,
           COUNT(DISTINCT CASE WHEN r.event_name = 'purchase' THEN r.user_pseudo_id END) / NULLIF(COUNT(DISTINCT r.user_pseudo_id), 0) AS cvr_no_ads
    FROM r JOIN s ON r.dataset = s.dataset
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY cv.list_position, cv.period) AS INTEGER) AS row_no, cv.period, cv.dataset_name,
       cv.active_users, cv.purchase_users, (CASE WHEN (cv.cvr) IS NULL OR (cv.cvr) = 0 THEN '0.00%' ELSE (printf('%.2f', CASE WHEN (abs((cv.cvr) * 100) * 8) % 2 = 1 THEN (cv.cvr) * 100 + sign(cv.cvr) * 0.001 ELSE (cv.cvr) * 100 END) || '%') END) AS cvr_pct, (CASE WHEN (na.cvr_no_ads) IS NULL OR (na.cvr_no_ads) = 0 THEN '' ELSE (printf('%.2f', CASE WHEN (abs((na.cvr_no_ads) * 100) * 8) % 2 = 1 THEN (na.cvr_no_ads) * 100 + sign(na.cvr_no_ads) * 0.001 ELSE (na.cvr_no_ads) * 100 END) || '%') END) AS cvr_no_ads_pct,
       cv.dataset_description
FROM cv LEFT JOIN na ON cv.list_position = na.list_position AND cv.period = na.period
