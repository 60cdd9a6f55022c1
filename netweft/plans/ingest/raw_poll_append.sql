WITH deliveries AS (
    SELECT file_name, ntile(2) OVER (ORDER BY file_name) AS load_no
    FROM (SELECT DISTINCT file_name FROM csv_lines WHERE starts_with(file_name, 'polls_'))
),
grown AS (
    SELECT *, 0 AS load_no FROM interface_polls
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-04-04' + (load_no - 1) * INTERVAL 1 HOUR AS received_ts
    FROM $csv_ingest_polls JOIN deliveries USING (file_name)
    WHERE interface_id IS NOT NULL AND metric_ts IS NOT NULL
),
-- Cutoffs only rise, so a poll is counted exactly if its own load's refresh reached back to it.
counted AS (
    FROM grown
    WHERE metric_ts >= (
        SELECT coalesce(date_trunc('hour', max(metric_ts)) - INTERVAL 3 HOUR, '-infinity')
        FROM grown AS stored WHERE stored.load_no < grown.load_no
    )
)
SELECT received.*, poll_count, peak_utilization_pct_out, total_errors
FROM (
    SELECT interface_id, date_trunc('hour', metric_ts) AS metric_hour, count(*) AS raw_polls,
           min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts
    FROM grown GROUP BY ALL
) AS received
LEFT JOIN (WITH interface_polls AS (FROM counted) FROM $interface_metric_hourly)
    USING (interface_id, metric_hour)
