-- Event names equal to a funnel name only after NFC, trimming and lower-casing.
WITH w AS (
    SELECT * FROM ga_events WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL AND table_suffix BETWEEN '20240315' AND '20250315'
),
fnames AS (
    SELECT unnest(['first_visit', 'first_open', 'プラン選択', 'view_item', '予約内容入力', 'begin_checkout', '個人情報入力', 'add_payment_info', '予約完了', 'purchase']) AS n
),
v AS (
    SELECT DISTINCT w.event_name, fnames.n AS canonical_name
    FROM w JOIN fnames ON lower(trim(nfc_normalize(w.event_name))) = fnames.n
    WHERE w.event_name NOT IN (SELECT n FROM fnames)
)
SELECT w.dataset, w.event_name, v.canonical_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT w.user_pseudo_id) AS BIGINT) AS users
FROM w JOIN v ON w.event_name = v.event_name
GROUP BY 1, 2, 3
