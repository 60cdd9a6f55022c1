SELECT device_id, count(*) AS interface_count,
       count(*) FILTER (is_monitored) AS monitored_interface_count
FROM interfaces
WHERE device_id IS NOT NULL
GROUP BY ALL
