-- Window events of enabled entries carrying one of the ten funnel names, with the stage.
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
)
SELECT s.list_position, s.dataset_name, s.dataset_description, w.period, w.event_timestamp, w.event_name, w.user_pseudo_id,
       CAST(CASE WHEN w.event_name IN ('first_visit', 'first_open') THEN 1
                 WHEN w.event_name IN ('プラン選択', 'view_item') THEN 2
                 WHEN w.event_name IN ('予約内容入力', 'begin_checkout') THEN 3
                 WHEN w.event_name IN ('個人情報入力', 'add_payment_info') THEN 4
                 ELSE 5 END AS INTEGER) AS stage
FROM w JOIN s ON w.dataset = s.dataset
WHERE w.event_name IN ('first_visit', 'first_open', 'プラン選択', 'view_item', '予約内容入力', 'begin_checkout', '個人情報入力', 'add_payment_info', '予約完了', 'purchase')
