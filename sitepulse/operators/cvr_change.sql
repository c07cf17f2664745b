-- Monthly CVR and no-ads CVR with ratios to each sequence's previous existing month.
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
),
b AS (
    SELECT *, lag(cvr) OVER (PARTITION BY list_position ORDER BY period) AS prev FROM cv
),
n AS (
    SELECT *, lag(cvr_no_ads) OVER (PARTITION BY list_position ORDER BY period) AS prev_na FROM na
),
j AS (
    SELECT b.list_position, b.dataset_name, b.dataset_description, b.period, b.cvr,
           CASE WHEN b.cvr <> 0 AND b.prev <> 0 THEN b.cvr / b.prev END AS change_rate,
           n.cvr_no_ads,
           CASE WHEN n.cvr_no_ads <> 0 AND n.prev_na <> 0 THEN n.cvr_no_ads / n.prev_na END AS no_ads_change_rate
    FROM b LEFT JOIN n ON b.list_position = n.list_position AND b.period = n.period
)
SELECT list_position, dataset_name, dataset_description, period, cvr, change_rate,
       CASE WHEN change_rate IS NOT NULL THEN (printf('%.2f', CASE WHEN (abs(((change_rate) - 1) * 100) * 8) % 2 = 1 THEN ((change_rate) - 1) * 100 + sign((change_rate) - 1) * 0.001 ELSE ((change_rate) - 1) * 100 END) || '%') END AS change_rate_percentage,
       cvr_no_ads, no_ads_change_rate
FROM j
