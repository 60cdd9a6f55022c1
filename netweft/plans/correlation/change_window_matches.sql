SELECT incident_number, change_number, device_id, t.opened_ts, effective_start_ts, effective_end_ts,
       change_type, change_risk, change_outcome,
       linked_change_number IS NOT DISTINCT FROM change_number AS is_linked
FROM $incident_scope AS t
JOIN incidents USING (incident_number)
JOIN $device_changes USING (device_id)
WHERE t.opened_ts BETWEEN effective_start_ts AND effective_end_ts
