SELECT interface_id, device_id, mismatch, count(metric_ts) AS poll_count,
       max(metric_ts) AS last_poll_ts
FROM (
    SELECT *, 'not_in_inventory' AS mismatch
    FROM interface_polls ANTI JOIN interfaces USING (interface_id)
    UNION ALL BY NAME
    SELECT *, 'never_polled' AS mismatch
    FROM interfaces ANTI JOIN interface_polls USING (interface_id) WHERE is_monitored
    UNION ALL BY NAME
    SELECT *, 'not_marked_monitored' AS mismatch
    FROM interfaces JOIN interface_polls USING (interface_id) WHERE is_monitored IS NOT TRUE
)
GROUP BY ALL
