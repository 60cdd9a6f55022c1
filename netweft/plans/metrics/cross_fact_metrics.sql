WITH grouped AS (
    SELECT {site_code: site_code, metric_date: opened_date} AS keys, * FROM $incident_facts
),
links AS (
    SELECT site_code, metric_date, max(peak_utilization_pct_out) AS peak_utilization,
           sum(total_errors)::BIGINT AS total_errors
    FROM $interface_performance_hourly
    GROUP BY ALL
)
SELECT coalesce(t.site_code, l.site_code) AS site_code,
       coalesce(t.metric_date, l.metric_date) AS metric_date,
       coalesce(incident_count, 0) AS incident_count, mean_time_to_resolve, peak_utilization,
       total_errors
FROM $incident_metrics_of_groups AS t
FULL JOIN links AS l
    ON t.site_code IS NOT DISTINCT FROM l.site_code
    AND t.metric_date IS NOT DISTINCT FROM l.metric_date
