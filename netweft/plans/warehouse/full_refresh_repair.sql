SELECT interface_id, metric_hour, was.poll_count AS stored_poll_count, now.poll_count,
       was.peak_utilization_pct_out AS stored_peak_utilization_pct_out,
       now.peak_utilization_pct_out, was.total_errors AS stored_total_errors, now.total_errors
FROM $interface_metric_hourly AS now
LEFT JOIN $incremental_hourly_rollup AS was USING (interface_id, metric_hour)
WHERE now.poll_count IS DISTINCT FROM was.poll_count
