SELECT incident_number, facility, mnemonic, count(*) AS event_count,
       count(*) FILTER (severity <= 3) AS critical_count, min(severity) AS worst_severity,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM $incident_scope JOIN syslog_events USING (device_id)
WHERE opened_ts - INTERVAL 1 HOUR <= event_ts AND event_ts < opened_ts
GROUP BY ALL
