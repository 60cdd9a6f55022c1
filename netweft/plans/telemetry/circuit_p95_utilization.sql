SELECT circuit_id, date_trunc('month', metric_ts)::DATE AS month_start,
       count(*) AS reading_count, count(DISTINCT interface_id) AS interface_count,
       list_sort(list(utilization_pct_out))[(95 * count(*) + 99) // 100] AS p95_utilization,
       max(utilization_pct_out) AS peak_utilization
FROM interface_polls JOIN interfaces USING (interface_id)
WHERE circuit_id IS NOT NULL AND utilization_pct_out IS NOT NULL
GROUP BY ALL
