-- The row count of each model when it is built into an empty warehouse.
FROM (VALUES
    ('stage_site', 'view', (SELECT count(*) FROM sites)),
    ('stage_device', 'view', (SELECT count(*) FROM devices)),
    ('stage_interface', 'view', (SELECT count(*) FROM interfaces)),
    ('stage_interface_metric', 'view', (SELECT count(*) FROM interface_polls)),
    ('stage_device_health', 'view', (SELECT count(*) FROM device_health)),
    ('stage_syslog_event', 'view', (SELECT count(*) FROM syslog_events)),
    ('stage_incident', 'view', (SELECT count(*) FROM incidents)),
    ('stage_change_request', 'view', (SELECT count(*) FROM change_requests)),
    ('stage_issue', 'view', (SELECT count(*) FROM issues)),
    ('ci_resolved', 'view', (SELECT count(*) FROM incidents)),
    ('dim_device', 'table', (SELECT count(*) FROM devices)),
    ('time_spine_hourly', 'table', (SELECT count(*) FROM $time_spine_hourly)),
    ('interface_metric_hourly', 'incremental', (SELECT count(*) FROM $interface_metric_hourly)),
    ('interface_performance_hourly', 'incremental',
     (SELECT count(*) FROM $interface_performance_hourly)),
    ('incident_telemetry_correlation', 'incremental', (SELECT count(*) FROM $incident_scope)),
    ('device_snapshot', 'snapshot', (SELECT count(*) FROM devices))
) AS sizes (model, materialization, size)
