-- Monthly CVR after removing every window row of users first acquired through a 'cpm' medium.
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
),
r AS (
    SELECT w.* FROM w
    WHERE NOT EXISTS (
        SELECT 1 FROM acq a
        WHERE a.dataset = w.dataset AND a.user_pseudo_id = w.user_pseudo_id AND a.first_medium LIKE '%cpm%'
    )
),
c AS (
    SELECT s.list_position, s.dataset_name, s.dataset_description, r.period,
           CAST(COUNT(DISTINCT r.user_pseudo_id) AS BIGINT) AS active_users_no_ads,
           CAST(COUNT(DISTINCT CASE WHEN r.event_name = 'purchase' THEN r.user_pseudo_id END) AS BIGINT) AS purchase_users_no_ads
    FROM r JOIN s ON r.dataset = s.dataset
    GROUP BY 1, 2, 3, 4
)
SELECT *, purchase_users_no_ads / NULLIF(active_users_no_ads, 0) AS cvr_no_ads FROM c
