-- Correlated incidents with their device's dimensions.
FROM $incident_telemetry_correlation JOIN $dim_device USING (device_id)
