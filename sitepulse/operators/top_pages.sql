-- Twenty most viewed page paths per entry and month with distinct users.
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
pv AS (
    SELECT dataset, period, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc FROM w WHERE event_name = 'page_view'
),
pp AS (
    SELECT dataset, period, user_pseudo_id,
           CASE WHEN coalesce(regexp_extract(loc, '://[^/?#]*(/[^?#]*)?', 1), '') = '' THEN '/'
                ELSE regexp_extract(loc, '://[^/?#]*(/[^?#]*)?', 1) END AS page_path
    FROM pv WHERE strpos(loc, '://') > 0
),
agg AS (
    SELECT dataset, period, page_path, CAST(COUNT(*) AS BIGINT) AS page_views,
           CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS unique_users
    FROM pp GROUP BY ALL
),
rk AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, period ORDER BY page_views DESC, page_path) AS page_rank FROM agg
)
SELECT s.list_position, s.dataset_name, s.dataset_description, rk.period, CAST(rk.page_rank AS INTEGER) AS page_rank,
       rk.page_path, rk.page_views, rk.unique_users
FROM rk JOIN s ON rk.dataset = s.dataset
WHERE rk.page_rank <= 20
