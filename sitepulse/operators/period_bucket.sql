-- Month and quarter labels of every distinct event_date.
SELECT event_date, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day,
       strftime(try_strptime(event_date, '%Y%m%d'), '%Y-%m') AS month_label,
       strftime(try_strptime(event_date, '%Y%m%d'), '%Y') || '-Q' || CAST(quarter(try_strptime(event_date, '%Y%m%d')) AS VARCHAR) AS quarter_label
FROM (SELECT DISTINCT event_date FROM ga_events)
