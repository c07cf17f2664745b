-- Per entry and label: users and CVR against the label's previous existing month.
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
ft AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS first_event_timestamp, src AS first_source, med AS first_medium
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, user_pseudo_id
                                     ORDER BY event_timestamp, src NULLS FIRST, med NULLS FIRST) AS rn
        FROM (
            SELECT dataset, user_pseudo_id, event_timestamp,
                   coalesce(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value, traffic_source.source) AS src,
                   coalesce(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value, traffic_source.medium) AS med
            FROM w WHERE user_pseudo_id IS NOT NULL
        )
    ) WHERE rn = 1
),
up AS (
    SELECT dataset, period, user_pseudo_id, MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM w GROUP BY dataset, period, user_pseudo_id
),
lab AS (
    SELECT up.*, coalesce(ft.first_source, '(direct)') || ' / ' || coalesce(ft.first_medium, '(none)') AS source_medium
    FROM up LEFT JOIN ft ON up.dataset = ft.dataset AND up.user_pseudo_id = ft.user_pseudo_id
),
agg AS (
    SELECT dataset, period, source_medium,
           CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS total_users,
           CAST(COUNT(DISTINCT CASE WHEN p = 1 THEN user_pseudo_id END) AS BIGINT) AS purchase_users
    FROM lab GROUP BY ALL
),
t AS (
    SELECT s.list_position, s.dataset_name, s.dataset_description, a.period, a.source_medium,
           a.total_users, a.purchase_users,
           a.purchase_users / NULLIF(a.total_users, 0) AS cvr_by_source,
           a.total_users / NULLIF(SUM(a.total_users) OVER (PARTITION BY a.dataset, a.period), 0) AS user_percentage
    FROM agg a JOIN s ON a.dataset = s.dataset
)
SELECT list_position, dataset_name, dataset_description, period, source_medium, total_users,
       CASE WHEN total_users <> 0 AND prev_u <> 0 THEN total_users / prev_u END AS users_change_rate,
       cvr_by_source,
       CASE WHEN cvr_by_source <> 0 AND prev_c <> 0 THEN cvr_by_source / prev_c END AS cvr_change_rate
FROM (
    SELECT *, lag(total_users) OVER (PARTITION BY list_position, source_medium ORDER BY period) AS prev_u,
              lag(cvr_by_source) OVER (PARTITION BY list_position, source_medium ORDER BY period) AS prev_c
    FROM t
)
