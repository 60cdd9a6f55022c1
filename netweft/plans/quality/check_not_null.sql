FROM $staged_keys WHERE row_key IS NULL
UNION ALL SELECT 'stage_device', 'hostname', device_id FROM devices WHERE hostname IS NULL
UNION ALL SELECT 'stage_interface', 'device_id', interface_id
    FROM interfaces WHERE device_id IS NULL
UNION ALL SELECT 'stage_interface', 'is_monitored', interface_id
    FROM interfaces WHERE is_monitored IS NULL
UNION ALL SELECT 'stage_interface_metric', 'metric_ts', interface_id
    FROM interface_polls WHERE metric_ts IS NULL
UNION ALL SELECT 'stage_incident', 'opened_ts', incident_number
    FROM incidents WHERE opened_ts IS NULL
