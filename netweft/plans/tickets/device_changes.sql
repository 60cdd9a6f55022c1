-- Each change with every device that it names.
SELECT device_id, c.* FROM $stage_change_request AS c JOIN $stage_device ON cmdb_ci_clean = hostname
UNION
SELECT device_id, c.* FROM $stage_change_request AS c JOIN $stage_device ON cmdb_ci_clean = fqdn
