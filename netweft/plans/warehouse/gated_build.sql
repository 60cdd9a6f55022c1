-- A model is skipped exactly if a check fails on one of its ancestors.
WITH failing AS (
    SELECT model FROM $staging_build WHERE failures > 0
    UNION ALL SELECT model FROM $mart_quality_report WHERE failures > 0
    UNION ALL SELECT 'ci_resolved' FROM $check_resolution_rate WHERE NOT passed
),
skipped AS (
    SELECT descendant
    FROM (VALUES
        ('ci_resolved', ['stage_incident', 'stage_device']),
        ('dim_device', ['stage_device', 'stage_site', 'stage_interface']),
        ('interface_metric_hourly', ['stage_interface_metric']),
        ('interface_performance_hourly',
         ['interface_metric_hourly', 'dim_device', 'stage_interface_metric', 'stage_device',
          'stage_site', 'stage_interface']),
        ('incident_telemetry_correlation',
         ['ci_resolved', 'stage_incident', 'stage_device', 'stage_interface',
          'stage_interface_metric', 'stage_syslog_event', 'stage_change_request'])
    ) AS lineage (descendant, ancestors)
    JOIN failing ON list_contains(ancestors, model)
)
SELECT model,
       CASE WHEN is_skipped THEN 'skipped' WHEN n > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(is_skipped, NULL, size) AS row_count,
       if(is_skipped, NULL, coalesce(n, 0)) AS failed_checks
FROM (SELECT *, model IN (FROM skipped) AS is_skipped FROM $model_sizes)
LEFT JOIN (SELECT model, count(*) AS n FROM failing GROUP BY model) USING (model)
WHERE model <> 'device_snapshot'
