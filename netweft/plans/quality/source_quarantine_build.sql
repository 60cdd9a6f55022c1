-- Keys other than event_id are taken to be unique and filled.
WITH clean_devices AS (
    SELECT devices.* FROM devices JOIN sites USING (site_code)
    WHERE hostname IS NOT NULL AND region IS NOT NULL
    QUALIFY device_id = min(device_id) OVER (PARTITION BY lower(trim(hostname, ' ')))
),
clean_interfaces AS (
    FROM interfaces SEMI JOIN clean_devices USING (device_id) WHERE is_monitored IS NOT NULL
),
clean_polls AS (
    FROM interface_polls
    WHERE coalesce(utilization_pct_out, 0) BETWEEN 0 AND 100
      AND coalesce(poll_status, 'ok') IN ('ok', 'timeout', 'partial')
),
clean_events AS (SELECT DISTINCT * FROM syslog_events WHERE coalesce(severity, 0) BETWEEN 0 AND 7),
clean_incidents AS (
    FROM incidents
    WHERE opened_ts IS NOT NULL AND coalesce(severity, 'S1') IN ('S1', 'S2', 'S3', 'S4')
),
clean_changes AS (
    FROM change_requests
    WHERE coalesce(outcome, 'failed') IN ('successful', 'backed_out', 'failed')
),
built AS (
    WITH devices AS (FROM clean_devices), interfaces AS (FROM clean_interfaces),
         interface_polls AS (FROM clean_polls), syslog_events AS (FROM clean_events),
         incidents AS (FROM clean_incidents), change_requests AS (FROM clean_changes)
    FROM $gated_build
)
SELECT built.*, if(starts_with(model, 'stage_'), size - row_count, NULL) AS quarantined_rows
FROM built JOIN $model_sizes USING (model)
