SELECT *, count(*) AS n
FROM (
    SELECT 'stage_interface_metric' AS model, interface_id AS entity_id, metric_ts
    FROM interface_polls
    UNION ALL SELECT 'stage_device_health', device_id, metric_ts FROM device_health
)
GROUP BY ALL
HAVING n > 1
