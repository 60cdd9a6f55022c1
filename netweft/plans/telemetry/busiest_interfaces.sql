SELECT site_region, metric_date,
       (row_number() OVER (PARTITION BY site_region, metric_date
                           ORDER BY elevated_hours DESC, peak_utilization DESC, interface_id))::INT
           AS interface_rank,
       * EXCLUDE (site_region, metric_date)
FROM (
    SELECT site_region, metric_date, interface_id, device_id, hostname,
           count(*) FILTER (peak_utilization_pct_out >= 80) AS elevated_hours,
           max(peak_utilization_pct_out) AS peak_utilization,
           sum(total_errors)::BIGINT AS total_errors
    FROM $interface_performance_hourly
    GROUP BY ALL
)
WHERE peak_utilization IS NOT NULL
QUALIFY interface_rank <= 10
