-- The syslog events that arrived in time, each once.
SELECT DISTINCT ON (event_id) *
FROM syslog_events
WHERE device_id IS NOT NULL AND received_ts <= event_ts + INTERVAL 3 HOUR
