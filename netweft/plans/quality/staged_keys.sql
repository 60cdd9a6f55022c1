-- Every staged row by its model and first column.
SELECT 'stage_site' AS model, 'site_code' AS column_name, site_code AS row_key FROM sites
UNION ALL SELECT 'stage_device', 'device_id', device_id FROM devices
UNION ALL SELECT 'stage_interface', 'interface_id', interface_id FROM interfaces
UNION ALL SELECT 'stage_interface_metric', 'interface_id', interface_id FROM interface_polls
UNION ALL SELECT 'stage_device_health', 'device_id', device_id FROM device_health
UNION ALL SELECT 'stage_syslog_event', 'event_id', event_id::VARCHAR FROM syslog_events
UNION ALL SELECT 'stage_incident', 'incident_number', incident_number FROM incidents
UNION ALL SELECT 'stage_change_request', 'change_number', change_number FROM change_requests
UNION ALL SELECT 'stage_issue', 'issue_key', issue_key FROM issues
