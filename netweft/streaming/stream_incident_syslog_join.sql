SELECT incident_number, event_id, device_id, opened_ts, event_ts, severity AS syslog_severity,
       mnemonic
FROM $incident_scope JOIN $timely_events USING (device_id)
WHERE severity <= 3 AND opened_ts - INTERVAL 1 HOUR <= event_ts AND event_ts < opened_ts
