-- Distinct user ids shared by the window events of each pair of enabled entries.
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
du AS (SELECT DISTINCT dataset, user_pseudo_id FROM w WHERE user_pseudo_id IS NOT NULL),
pair AS (
    SELECT a.dataset AS ds_a, b.dataset AS ds_b, COUNT(*) AS shared_users
    FROM du a JOIN du b ON a.user_pseudo_id = b.user_pseudo_id AND a.dataset <> b.dataset
    GROUP BY 1, 2
)
SELECT sa.list_position AS list_position_a, sb.list_position AS list_position_b,
       sa.dataset_name AS dataset_name_a, sb.dataset_name AS dataset_name_b, CAST(p.shared_users AS BIGINT) AS shared_users
FROM pair p JOIN s sa ON p.ds_a = sa.dataset JOIN s sb ON p.ds_b = sb.dataset
WHERE sa.list_position < sb.list_position
