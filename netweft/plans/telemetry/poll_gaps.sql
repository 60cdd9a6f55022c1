WITH neighbours AS (
    SELECT interface_id, metric_ts AS gap_start_ts,
           lead(metric_ts) OVER (PARTITION BY interface_id ORDER BY metric_ts) AS gap_end_ts,
           device_id
    FROM $monitored_polls
    WHERE poll_status = 'ok'
)
SELECT *, (
           SELECT count(*) FROM interface_polls AS p
           WHERE p.interface_id = n.interface_id
             AND p.metric_ts > n.gap_start_ts AND p.metric_ts < n.gap_end_ts
       ) AS other_poll_count
FROM neighbours AS n
WHERE gap_end_ts >= gap_start_ts + INTERVAL 10 MINUTE
