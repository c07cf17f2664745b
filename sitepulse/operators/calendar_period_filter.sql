-- Current and previous month and quarter bounds of each request day.
WITH r AS (SELECT run_id, CAST(timezone('UTC', fired_at) AS DATE) AS day FROM report_runs)
SELECT run_id, day,
       CAST(date_trunc('month', day) AS DATE) AS current_month_start,
       CAST(last_day(day) AS DATE) AS current_month_end,
       CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS previous_month_start,
       CAST(date_trunc('month', day) - INTERVAL 1 DAY AS DATE) AS previous_month_end,
       CAST(date_trunc('quarter', day) AS DATE) AS current_quarter_start,
       CAST(date_trunc('quarter', day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS current_quarter_end,
       CAST(date_trunc('quarter', day) - INTERVAL 3 MONTH AS DATE) AS previous_quarter_start,
       CAST(date_trunc('quarter', day) - INTERVAL 1 DAY AS DATE) AS previous_quarter_end
FROM r
