SELECT *, overlapping_change_number IS NOT NULL AS opened_during_change_window,
       peak_util_out_prior_window >= 80 AS had_elevated_utilization
FROM $incident_scope
LEFT JOIN (
    SELECT incident_number,
           avg(utilization_pct_out) AS avg_util_out_prior_window,
           max(utilization_pct_out) AS peak_util_out_prior_window,
           sum(errors)::BIGINT AS errors_prior_window,
           max(latency_ms_p95) AS peak_latency_p95_prior_window,
           max(packet_loss_pct) AS peak_loss_prior_window,
           count(*) FILTER (poll_status <> 'ok') AS failed_polls_prior_window,
           count(DISTINCT interface_id) AS monitored_interfaces_observed
    FROM $prior_polls GROUP BY ALL
) USING (incident_number)
LEFT JOIN (
    SELECT incident_number,
           sum(event_count)::BIGINT AS syslog_events_prior_window,
           sum(critical_count)::BIGINT AS critical_events_prior_window,
           min(worst_severity) AS worst_severity_prior_window
    FROM $precursor_syslog GROUP BY ALL
) USING (incident_number)
LEFT JOIN $change_overlap USING (incident_number)
