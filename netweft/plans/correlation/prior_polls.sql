-- One row per severe incident and poll in the hour before it.
SELECT t.incident_number, p.*
FROM $incident_scope AS t
JOIN $monitored_polls AS p USING (device_id)
WHERE t.opened_ts - INTERVAL 1 HOUR <= p.metric_ts AND p.metric_ts < t.opened_ts
