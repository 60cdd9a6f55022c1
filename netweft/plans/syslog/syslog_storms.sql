WITH events AS (
    SELECT *, event_ts < lag(event_ts) OVER w + INTERVAL 5 MINUTE AS continues
    FROM (SELECT DISTINCT ON (event_id) * FROM syslog_events)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
)
SELECT device_id, start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (severity <= 3) AS critical_count,
       count(DISTINCT mnemonic) AS mnemonic_count, min(severity) AS worst_severity
FROM (
    SELECT *, max(if(continues, NULL, event_ts)) OVER (PARTITION BY device_id ORDER BY event_ts)
                  AS start_ts
    FROM events
)
GROUP BY ALL
HAVING event_count >= 10
