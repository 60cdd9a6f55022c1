SELECT change_number, device_id,
       count(*) FILTER (is_before) AS polls_before, count(*) FILTER (is_after) AS polls_after,
       avg(utilization_pct_out) FILTER (is_before) AS avg_util_before,
       avg(utilization_pct_out) FILTER (is_after) AS avg_util_after,
       (sum(errors) FILTER (is_before))::BIGINT AS errors_before,
       (sum(errors) FILTER (is_after))::BIGINT AS errors_after
FROM (
    SELECT *, metric_ts < effective_start_ts AS is_before, metric_ts > effective_end_ts AS is_after
    FROM $device_changes JOIN $monitored_polls USING (device_id)
    WHERE effective_start_ts <= effective_end_ts
      AND metric_ts >= effective_start_ts - INTERVAL 1 HOUR
      AND metric_ts <= effective_end_ts + INTERVAL 1 HOUR
)
WHERE is_before OR is_after
GROUP BY ALL
