-- The true counts that the distinct-device sketches estimate.
WITH critical AS (
    SELECT event_ts::DATE AS day, device_id FROM syslog_events
    WHERE severity <= 3 AND device_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_date, count(*) FILTER (day = event_date) AS critical_rows,
       count(DISTINCT device_id) FILTER (day = event_date) AS devices_day,
       count(DISTINCT device_id) AS devices_7d
FROM (SELECT DISTINCT day AS event_date FROM critical)
JOIN critical ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date
