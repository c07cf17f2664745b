-- Distinct events over every column but table_suffix.
SELECT DISTINCT dataset, event_date, event_timestamp, event_name, user_pseudo_id, event_params, traffic_source, device, geo
FROM ga_events
