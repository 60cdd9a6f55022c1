SELECT t.incident_number, t.device_id, count(issue_key) AS issue_count,
       count(issue_key) FILTER (issues.resolved_ts IS NULL) AS open_issue_count,
       first(issue_key ORDER BY created_ts NULLS LAST, issue_key) AS first_issue_key,
       min(created_ts) AS first_issue_ts,
       if(open_issue_count = 0, max(issues.resolved_ts), NULL) AS all_resolved_ts
FROM $incident_scope AS t
LEFT JOIN issues ON linked_incident_number = t.incident_number
GROUP BY t.incident_number, t.device_id
