SELECT dimension_name, dimension_value, count(DISTINCT device_id) AS device_count
FROM (SELECT *, strftime(install_date, '%Y-%m') AS installed_at FROM $dim_device)
UNPIVOT INCLUDE NULLS (dimension_value FOR dimension_name IN (
    site_region, device_class, vendor, owning_team, environment, site_code, installed_at
))
GROUP BY ALL
