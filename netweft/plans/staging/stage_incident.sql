SELECT incident_number, COLUMNS('_ts'), opened_ts::DATE AS opened_date,
       date_diff('minute', opened_ts, resolved_ts) AS minutes_to_resolve,
       resolved_ts IS NULL AS is_open,
       severity AS incident_severity, assignment_group, short_description,
       cmdb_ci AS cmdb_ci_raw, lower(trim(cmdb_ci, ' ')) AS cmdb_ci_clean,
       close_code, root_cause_category, linked_change_number
FROM incidents
