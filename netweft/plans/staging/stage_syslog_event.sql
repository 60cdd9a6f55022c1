SELECT event_id, device_id, event_ts, facility, severity AS syslog_severity,
       severity <= 3 AS is_critical_event, mnemonic, raw_message
FROM syslog_events
