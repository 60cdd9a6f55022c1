WITH reboots AS (
    SELECT *, lag(metric_ts) OVER w AS previous_ts,
           lag(uptime_seconds) OVER w AS previous_uptime_seconds
    FROM (
        SELECT device_id, metric_ts, min(uptime_seconds) AS uptime_seconds
        FROM device_health WHERE uptime_seconds IS NOT NULL GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY device_id ORDER BY metric_ts)
    QUALIFY uptime_seconds < previous_uptime_seconds
)
SELECT *, EXISTS (
           FROM $device_changes AS c
           WHERE c.device_id = r.device_id
             AND r.metric_ts BETWEEN c.effective_start_ts AND c.effective_end_ts
       ) AS during_change
FROM reboots AS r
