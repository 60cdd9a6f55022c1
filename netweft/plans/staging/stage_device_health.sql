SELECT device_id, metric_ts, metric_ts::DATE AS metric_date, * EXCLUDE (device_id, metric_ts)
FROM device_health
