SELECT interface_id, time_bucket(INTERVAL 1 HOUR, metric_ts) AS metric_hour,
       metric_ts::DATE AS metric_date,
       count(*) AS poll_count,
       count(*) FILTER (poll_status <> 'ok') AS failed_poll_count,
       avg(COLUMNS('utilization_pct_.*')) AS 'avg_\0',
       max(utilization_pct_out) AS peak_utilization_pct_out,
       sum(in_errors + out_errors)::BIGINT AS total_errors,
       sum(in_discards + out_discards)::BIGINT AS total_discards,
       avg(latency_ms_p50) AS avg_latency_ms_p50,
       max(COLUMNS('latency_ms_p95|packet_loss_pct')) AS 'peak_\0'
FROM interface_polls
GROUP BY ALL
