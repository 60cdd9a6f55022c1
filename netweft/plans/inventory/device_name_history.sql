WITH today AS $stage_device,
names AS (
    SELECT device_id, hostname, min(seen_ts) AS first_seen_ts, max(seen_ts) AS last_seen_ts,
           bool_or(is_today) AS in_use
    FROM (
        SELECT device_id, lower(trim(hostname, ' ')), exported_ts, false FROM device_exports
        UNION ALL
        SELECT device_id, hostname, (SELECT max(exported_ts) FROM device_exports) + INTERVAL 1 DAY,
               true
        FROM today
    ) AS sightings (device_id, hostname, seen_ts, is_today)
    WHERE hostname <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (in_use),
       CASE WHEN in_use THEN 'in_use'
            WHEN device_id IN (SELECT device_id FROM today) THEN 'renamed'
            ELSE 'deleted'
       END AS fate
FROM names
