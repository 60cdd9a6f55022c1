SELECT change_number, COLUMNS('_ts'),
       coalesce(actual_start_ts, planned_start_ts) AS effective_start_ts,
       coalesce(actual_end_ts, planned_end_ts) AS effective_end_ts,
       risk AS change_risk, change_type, implementer_group, outcome AS change_outcome,
       cmdb_ci AS cmdb_ci_raw, lower(trim(cmdb_ci, ' ')) AS cmdb_ci_clean
FROM change_requests
