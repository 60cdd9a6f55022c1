SELECT own.device_id, own.hostname, count(*) - 1 AS rival_devices,
       min(other.device_id) AS credited_device_id
FROM $stage_device AS own
JOIN $stage_device AS other ON other.hostname <> '' AND contains(own.hostname, other.hostname)
GROUP BY ALL
HAVING rival_devices > 0
