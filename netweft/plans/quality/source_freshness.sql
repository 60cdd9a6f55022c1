SELECT source_name, as_of, latest_ts,
       date_diff('microsecond', latest_ts, as_of) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error'
            WHEN age_hours > 12 THEN 'warn'
            ELSE 'pass'
       END AS status
FROM (
    SELECT 'interface_polls', max(metric_ts) FROM interface_polls
    UNION ALL SELECT 'device_health', max(metric_ts) FROM device_health
    UNION ALL SELECT 'syslog_events', max(event_ts) FROM syslog_events
) AS feeds (source_name, latest_ts),
unnest(['2024-04-02 06:00:00', '2024-04-02 18:00:00', '2024-04-03 06:00:00']::TIMESTAMP[])
    AS checks (as_of)
