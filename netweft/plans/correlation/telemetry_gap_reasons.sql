WITH polls AS $monitored_polls
SELECT incident_number, device_id,
       CASE WHEN opened_ts IS NULL THEN 'no_opened_time'
            WHEN NOT EXISTS (FROM interfaces AS i WHERE i.device_id = t.device_id AND is_monitored)
                THEN 'no_monitored_interface'
            WHEN opened_ts <= (SELECT min(metric_ts) FROM interface_polls) THEN 'before_telemetry'
            WHEN monitored_interfaces_observed IS NULL THEN 'no_polls'
            ELSE 'no_readings'
       END AS gap_reason,
       (
           SELECT max(metric_ts) FROM polls AS p
           WHERE p.device_id = t.device_id AND p.metric_ts < t.opened_ts
             AND p.utilization_pct_out IS NOT NULL
       ) AS last_reading_ts
FROM $incident_telemetry_correlation AS t
WHERE peak_util_out_prior_window IS NULL
