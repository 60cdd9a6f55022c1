WITH declared AS (
    SELECT check_name, split_part(target, '.', 1) AS model,
           split_part(target, '.', 2) AS column_name
    FROM (VALUES
        ('unique', ['stage_site.site_code', 'stage_device.device_id',
                    'stage_interface.interface_id', 'stage_syslog_event.event_id',
                    'stage_incident.incident_number', 'stage_change_request.change_number',
                    'stage_issue.issue_key']),
        ('not_null', ['stage_site.site_code', 'stage_device.device_id', 'stage_device.hostname',
                      'stage_interface.interface_id', 'stage_interface.device_id',
                      'stage_interface.is_monitored', 'stage_interface_metric.interface_id',
                      'stage_interface_metric.metric_ts', 'stage_device_health.device_id',
                      'stage_syslog_event.event_id', 'stage_incident.incident_number',
                      'stage_incident.opened_ts', 'stage_change_request.change_number',
                      'stage_issue.issue_key']),
        ('accepted_values', ['stage_interface_metric.poll_status',
                             'stage_incident.incident_severity',
                             'stage_change_request.change_outcome']),
        ('relationships', ['stage_device.site_code', 'stage_interface.device_id']),
        ('accepted_range', ['stage_interface_metric.utilization_pct_out',
                            'stage_syslog_event.syslog_severity'])
    ) AS kinds (check_name, targets), unnest(targets) AS each (target)
),
found AS (
    SELECT 'unique' AS check_name, model, column_name FROM $check_unique
    UNION ALL SELECT 'not_null', model, column_name FROM $check_not_null
    UNION ALL SELECT 'accepted_values', model, column_name FROM $check_accepted_values
    UNION ALL SELECT 'relationships', model, column_name FROM $check_relationships
    UNION ALL SELECT 'accepted_range', model, column_name FROM $check_accepted_range
)
SELECT model, column_name, check_name, coalesce(n, 0) AS failures,
       if(failures = 0, 'pass', 'fail') AS status, coalesce(size, 0) AS model_rows
FROM declared
LEFT JOIN (SELECT *, count(*) AS n FROM found GROUP BY ALL) USING (model, column_name, check_name)
LEFT JOIN (SELECT model, count(*) AS size FROM $staged_keys GROUP BY ALL) USING (model)
