-- The readings whose percentiles are estimated, in ascending order.
SELECT site_region, device_class, metric_ts::DATE AS metric_date,
       list_sort(list(latency_ms_p95)) AS readings
FROM interface_polls JOIN interfaces USING (interface_id) JOIN $dim_device USING (device_id)
WHERE latency_ms_p95 IS NOT NULL
GROUP BY ALL
