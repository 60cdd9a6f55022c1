SELECT * EXCLUDE (newest),
       CASE WHEN last_poll_ts IS NULL OR last_poll_ts < newest - INTERVAL 24 HOUR THEN 'error'
            WHEN last_poll_ts < newest - INTERVAL 12 HOUR THEN 'warn'
            ELSE 'pass'
       END AS status
FROM (
    SELECT interface_id, device_id, max(metric_ts) AS last_poll_ts,
           max(metric_ts) FILTER (poll_status = 'ok') AS last_ok_ts
    FROM interfaces LEFT JOIN interface_polls USING (interface_id)
    WHERE is_monitored
    GROUP BY ALL
), (SELECT max(metric_ts) AS newest FROM interface_polls)
