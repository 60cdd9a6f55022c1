WITH busy AS (FROM $prior_polls WHERE utilization_pct_out IS NOT NULL),
baselines AS (
    SELECT device_id, count(utilization_pct_out) AS readings, avg(utilization_pct_out) AS level
    FROM $monitored_polls ANTI JOIN busy USING (device_id, metric_ts)
    GROUP BY ALL
)
SELECT incident_number, device_id, window_avg, coalesce(readings, 0) AS baseline_polls,
       level AS baseline_avg, window_avg / nullif(level, 0) AS lift
FROM (
    SELECT incident_number, device_id, avg(utilization_pct_out) AS window_avg
    FROM busy GROUP BY ALL
)
LEFT JOIN baselines USING (device_id)
