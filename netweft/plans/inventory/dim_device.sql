SELECT device.* EXCLUDE (site_code, last_modified_ts), device.site_code,
       city AS site_city, region AS site_region, country AS site_country, tier AS site_tier,
       timezone AS site_timezone, ports.*, monitored_interface_count > 0 AS is_monitored_device
FROM $stage_device AS device
LEFT JOIN sites ON sites.site_code = device.site_code,
LATERAL (
    SELECT count(*) AS interface_count, count(*) FILTER (is_monitored) AS monitored_interface_count
    FROM interfaces WHERE interfaces.device_id = device.device_id
) AS ports
