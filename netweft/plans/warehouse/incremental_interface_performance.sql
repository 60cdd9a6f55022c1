WITH first_run AS (
    WITH hours AS $earlier_hourly_rollup,
    devices AS (
        SELECT DISTINCT * EXCLUDE (exported_ts) FROM device_exports
        WHERE exported_ts = TIMESTAMP '2024-04-01 00:00:00'
    )
    FROM $performance_of_hours
),
second_run AS (
    WITH hours AS $incremental_hourly_rollup
    FROM $performance_of_hours
    WHERE metric_hour >= (
        SELECT coalesce(max(metric_hour) - INTERVAL 3 HOUR, '-infinity') FROM first_run
    )
)
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (interface_id, metric_hour)
