-- The performance rows of a relation `hours`, which the enclosing statement defines.
SELECT interface_id, metric_hour, metric_date, device_id, if_name AS interface_name, speed_mbps,
       circuit_id, hostname, device_class, vendor, environment, owning_team, site_code, site_region,
       hours.* EXCLUDE (interface_id, metric_hour, metric_date)
FROM hours
JOIN interfaces USING (interface_id)
JOIN $dim_device USING (device_id)
