-- Staging keeps every row, key and null, so a source check fails just as its staging twin does.
SELECT source AS model, * EXCLUDE (model, source)
FROM $staging_build
JOIN (VALUES ('stage_site', 'sites'), ('stage_device', 'devices'),
             ('stage_interface', 'interfaces'), ('stage_incident', 'incidents'),
             ('stage_change_request', 'change_requests'), ('stage_issue', 'issues')
) AS twins (model, source) USING (model)
WHERE column_name NOT IN ('is_monitored', 'opened_ts') AND check_name <> 'accepted_values'
  AND (source, check_name) <> ('interfaces', 'relationships')
