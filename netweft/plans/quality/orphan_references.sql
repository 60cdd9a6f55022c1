SELECT source_name, column_name, missing_value, count(*) AS n, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM (
    SELECT 'interface_polls', 'interface_id', interface_id, metric_ts
    FROM interface_polls ANTI JOIN interfaces USING (interface_id)
    UNION ALL SELECT 'device_health', 'device_id', device_id, metric_ts
    FROM device_health ANTI JOIN devices USING (device_id)
    UNION ALL SELECT 'syslog_events', 'device_id', device_id, event_ts
    FROM syslog_events ANTI JOIN devices USING (device_id)
    UNION ALL SELECT 'incidents', 'linked_change_number', linked_change_number, opened_ts
    FROM incidents ANTI JOIN change_requests ON linked_change_number = change_number
    UNION ALL SELECT 'issues', 'linked_incident_number', linked_incident_number, created_ts
    FROM issues ANTI JOIN incidents ON linked_incident_number = incident_number
) AS lost (source_name, column_name, missing_value, ts)
WHERE missing_value IS NOT NULL
GROUP BY ALL
