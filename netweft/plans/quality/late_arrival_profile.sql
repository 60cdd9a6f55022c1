SELECT source_name, late_data_hours, count(ts) AS dated_rows,
       count(*) FILTER (received_ts > ts + to_hours(late_data_hours)) AS later_rows,
       later_rows / nullif(dated_rows, 0) AS later_share
FROM (
    SELECT 'interface_polls' AS source_name, metric_ts AS ts, received_ts FROM interface_polls
    UNION ALL SELECT 'syslog_events', event_ts, received_ts FROM syslog_events
), unnest([1, 3, 6, 12, 24, 48]) AS limits (late_data_hours)
GROUP BY source_name, late_data_hours
