SELECT incident_number, device_id, match_method, t.opened_ts, resolved_ts, opened_date,
       minutes_to_resolve, is_open, incident_severity, assignment_group, short_description
FROM $stage_incident AS t
JOIN $ci_resolved USING (incident_number)
WHERE is_resolved AND incident_severity IN ('S1', 'S2')
