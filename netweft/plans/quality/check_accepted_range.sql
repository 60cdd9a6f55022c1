SELECT 'stage_interface_metric' AS model, 'utilization_pct_out' AS column_name,
       interface_id AS row_key, metric_ts AS row_ts, utilization_pct_out AS bad_value
FROM interface_polls WHERE utilization_pct_out NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'stage_syslog_event', 'syslog_severity', event_id::VARCHAR, event_ts, severity
FROM syslog_events WHERE severity NOT BETWEEN 0 AND 7
