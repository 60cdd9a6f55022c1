SELECT 'stage_device' AS model, 'site_code' AS column_name, device_id AS row_key,
       site_code AS bad_value
FROM devices ANTI JOIN sites USING (site_code) WHERE site_code IS NOT NULL
UNION ALL
SELECT 'stage_interface', 'device_id', interface_id, device_id
FROM interfaces ANTI JOIN devices USING (device_id) WHERE device_id IS NOT NULL
