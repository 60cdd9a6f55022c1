SELECT interface_id, device_id, if_name AS interface_name,
       nullif(trim(if_description, ' '), '') AS interface_description,
       speed_mbps, is_monitored, circuit_id
FROM interfaces
