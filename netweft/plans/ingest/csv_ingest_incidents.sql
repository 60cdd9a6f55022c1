SELECT f[1] AS incident_number, times[1] AS opened_ts, times[2] AS resolved_ts,
       times[3] AS closed_ts, f[5] AS severity, f[6] AS assignment_group, f[7] AS short_description,
       f[8] AS cmdb_ci, f[9] AS close_code, f[10] AS root_cause_category,
       f[11] AS linked_change_number, file_name
FROM (SELECT *, [TRY_CAST(x AS TIMESTAMP) FOR x IN f[2:4]] AS times FROM $csv_fields)
WHERE starts_with(file_name, 'incidents_') AND len(f) = 11
  AND header = 'incident_number,opened_ts,resolved_ts,closed_ts,severity,assignment_group,'
      || 'short_description,cmdb_ci,close_code,root_cause_category,linked_change_number'
  AND f[2:4] IS NOT DISTINCT FROM [strftime(x, '%Y-%m-%d %H:%M:%S') FOR x IN times]
