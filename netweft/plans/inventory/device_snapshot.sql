WITH runs AS (
    FROM device_exports
    UNION ALL
    SELECT *, (SELECT max(exported_ts) + INTERVAL 1 DAY FROM device_exports) FROM devices
)
FROM (WITH device_exports AS (FROM runs) FROM $device_versions)
