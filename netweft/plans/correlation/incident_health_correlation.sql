SELECT incident_number, device_id, found.* EXCLUDE (incident_number)
FROM $incident_scope
LEFT JOIN (
    SELECT incident_number, count(*) AS reading_count, max(cpu_pct) AS peak_cpu_pct,
           max(memory_pct) AS peak_memory_pct, max(temperature_c) AS peak_temperature_c,
           min(bgp_peers_established) AS min_bgp_peers, min(uptime_seconds) AS min_uptime_seconds,
           count(*) FILTER (fan_state <> 'ok') AS fan_fault_count
    FROM $incident_scope JOIN device_health USING (device_id)
    WHERE opened_ts - INTERVAL 1 HOUR <= metric_ts AND metric_ts < opened_ts
    GROUP BY ALL
) AS found USING (incident_number)
