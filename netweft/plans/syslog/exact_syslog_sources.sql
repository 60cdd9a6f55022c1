-- The true row count of every pair of device and mnemonic, however rare.
SELECT device_id, mnemonic, count(*) AS row_count
FROM syslog_events
WHERE device_id IS NOT NULL AND mnemonic IS NOT NULL
GROUP BY ALL
