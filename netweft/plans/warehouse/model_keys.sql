-- The keys and times that a full build at run.as_of would store, and a row for a failed gate.
WITH failed_gate AS (FROM $check_resolution_rate WHERE NOT passed)
SELECT 'device_snapshot' AS model, device_id AS id, as_of AS ts,
       [lifecycle_state, owning_team, site_code] AS state
FROM devices, run
UNION ALL SELECT 'dim_device', device_id, NULL, NULL FROM devices
UNION ALL
SELECT 'time_spine_hourly', NULL,
       unnest(range(as_of - INTERVAL 5 YEAR, as_of + INTERVAL 30 DAY, INTERVAL 1 HOUR)), NULL
FROM run
UNION ALL
SELECT 'interface_metric_hourly', interface_id || metric_hour, metric_hour, NULL
FROM $interface_metric_hourly
UNION ALL
SELECT 'interface_performance_hourly', interface_id || metric_hour, metric_hour, NULL
FROM $interface_performance_hourly
UNION ALL
SELECT 'incident_telemetry_correlation', incident_number, opened_ts, NULL
FROM $incident_scope WHERE NOT EXISTS (FROM failed_gate)
UNION ALL SELECT 'gate', NULL, NULL, NULL FROM failed_gate
