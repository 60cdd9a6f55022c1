-- The polls of monitored interfaces, with their device.
SELECT device_id, interface_polls.*, in_errors + out_errors AS errors
FROM interface_polls JOIN interfaces USING (interface_id)
WHERE is_monitored
