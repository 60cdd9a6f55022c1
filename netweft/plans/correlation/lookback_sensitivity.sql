WITH trials AS (
    SELECT incident_number, device_id, lookback_hours, opened_ts,
           opened_ts - to_hours(lookback_hours) AS since
    FROM $incident_scope, (VALUES (1), (2), (6)) AS lengths (lookback_hours)
)
SELECT * EXCLUDE (device_id, opened_ts, since),
       peak_util_out_prior_window >= 80 AS had_elevated_utilization
FROM trials
LEFT JOIN (
    SELECT incident_number, lookback_hours,
           avg(utilization_pct_out) AS avg_util_out_prior_window,
           max(utilization_pct_out) AS peak_util_out_prior_window,
           sum(errors)::BIGINT AS errors_prior_window,
           count(*) FILTER (poll_status <> 'ok') AS failed_polls_prior_window
    FROM trials JOIN $monitored_polls USING (device_id)
    WHERE since <= metric_ts AND metric_ts < opened_ts
    GROUP BY ALL
) USING (incident_number, lookback_hours)
LEFT JOIN (
    SELECT incident_number, lookback_hours, count(*) AS syslog_events_prior_window,
           count(*) FILTER (severity <= 3) AS critical_events_prior_window
    FROM trials JOIN syslog_events USING (device_id)
    WHERE since <= event_ts AND event_ts < opened_ts
    GROUP BY ALL
) USING (incident_number, lookback_hours)
