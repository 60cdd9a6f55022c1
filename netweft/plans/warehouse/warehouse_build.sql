SELECT model, materialization,
       if(model = 'incident_telemetry_correlation' AND NOT passed, 'skipped', 'built') AS status,
       if(status = 'built', size, NULL) AS row_count
FROM $model_sizes, $check_resolution_rate
