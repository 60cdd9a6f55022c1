SELECT device_id, time_bucket(INTERVAL 1 HOUR, metric_ts) AS metric_hour,
       device_class, owning_team, site_region,
       count(*) AS reading_count, avg(cpu_pct) AS avg_cpu_pct, max(cpu_pct) AS peak_cpu_pct,
       max(memory_pct) AS peak_memory_pct, max(temperature_c) AS peak_temperature_c,
       min(bgp_peers_established) AS min_bgp_peers,
       count(*) FILTER (fan_state <> 'ok') AS fan_fault_count
FROM device_health JOIN $dim_device USING (device_id)
GROUP BY ALL
