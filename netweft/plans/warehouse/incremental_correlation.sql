WITH early_polls AS (FROM interface_polls WHERE received_ts < TIMESTAMP '2024-04-01 12:00:00'),
early_events AS (FROM syslog_events WHERE received_ts < TIMESTAMP '2024-04-01 12:00:00'),
first_run AS (
    WITH interface_polls AS (FROM early_polls), syslog_events AS (FROM early_events)
    FROM $incident_telemetry_correlation
),
second_run AS (
    FROM $current_correlation
    WHERE opened_ts > (SELECT max(opened_ts) FROM first_run) OR NOT EXISTS (FROM first_run)
)
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (incident_number)
