-- Per request: UTC as_of, status, period type and 12-month window.
WITH rw AS (
    SELECT run_id, CAST(timezone('UTC', fired_at) AS DATE) AS as_of,
           CASE WHEN coalesce(nullif(command, ''), 'monthly') IN ('monthly', 'all') THEN 'month'
                WHEN coalesce(nullif(command, ''), 'monthly') = 'quarterly' THEN 'quarter' END AS period_type
    FROM report_runs
)
SELECT run_id, as_of, CASE WHEN period_type IS NULL THEN 'rejected' ELSE 'ok' END AS status, period_type,
       CASE WHEN period_type IS NOT NULL THEN CAST(date_trunc('month', as_of) - INTERVAL 12 MONTH AS DATE) + CAST(day(as_of) - 1 AS INTEGER) END AS window_start,
       CASE WHEN period_type IS NOT NULL THEN as_of END AS window_end
FROM rw
