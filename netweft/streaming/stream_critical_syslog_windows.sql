SELECT device_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
       count(*) AS event_count, count(*) FILTER (severity <= 3) AS critical_count,
       min(severity) AS worst_severity
FROM $timely_events, range(0, 60, 15) AS shifts (back)
GROUP BY ALL
HAVING critical_count > 0
