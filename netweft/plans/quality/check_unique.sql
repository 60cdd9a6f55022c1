SELECT model, column_name, row_key AS bad_value, count(*) AS n
FROM (
    FROM $staged_keys WHERE model NOT IN ('stage_interface_metric', 'stage_device_health')
    UNION ALL SELECT 'dim_device', 'hostname', hostname FROM $dim_device
)
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING n > 1
