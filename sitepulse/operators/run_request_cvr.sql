-- CVR rows each accepted request reports for its own window and period type.
WITH rw AS (
    SELECT run_id, CAST(timezone('UTC', fired_at) AS DATE) AS as_of,
           CASE WHEN coalesce(nullif(command, ''), 'monthly') IN ('monthly', 'all') THEN 'month'
                WHEN coalesce(nullif(command, ''), 'monthly') = 'quarterly' THEN 'quarter' END AS period_type
    FROM report_runs
),
ok AS (
    SELECT run_id, period_type, CAST(date_trunc('month', as_of) - INTERVAL 12 MONTH AS DATE) + CAST(day(as_of) - 1 AS INTEGER) AS ws, as_of AS we
    FROM rw WHERE period_type IS NOT NULL
),
s AS (
    SELECT list_position, name AS dataset_name, description AS dataset_description, dataset FROM site_registry WHERE enabled
),
e AS (
    SELECT dataset, user_pseudo_id, event_name, event_date, CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS sd
    FROM ga_events WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL
),
x AS (
    SELECT ok.run_id, e.dataset, e.user_pseudo_id, e.event_name,
           CASE WHEN ok.period_type = 'month' THEN strftime(strptime(e.event_date, '%Y%m%d'), '%Y-%m')
                ELSE strftime(strptime(e.event_date, '%Y%m%d'), '%Y') || '-Q' || CAST(quarter(strptime(e.event_date, '%Y%m%d')) AS VARCHAR) END AS period
    FROM ok JOIN e ON e.sd BETWEEN ok.ws AND ok.we
)
SELECT x.run_id, s.list_position, s.dataset_name, s.dataset_description, x.period,
       CAST(COUNT(DISTINCT x.user_pseudo_id) AS BIGINT) AS active_users,
       CAST(COUNT(DISTINCT CASE WHEN x.event_name = 'purchase' THEN x.user_pseudo_id END) AS BIGINT) AS purchase_users,
       COUNT(DISTINCT CASE WHEN x.event_name = 'purchase' THEN x.user_pseudo_id END) / NULLIF(COUNT(DISTINCT x.user_pseudo_id), 0) AS cvr
FROM x JOIN s ON x.dataset = s.dataset
GROUP BY 1, 2, 3, 4, 5
