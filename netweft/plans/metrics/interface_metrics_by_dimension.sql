SELECT grain, date_trunc(grain, metric_hour)::TIMESTAMP AS period_start,
       site_region, device_class, owning_team,
       max(peak_utilization_pct_out) AS peak_utilization, sum(total_errors)::BIGINT AS total_errors
FROM $interface_performance_hourly, (VALUES ('hour'), ('day'), ('week')) AS grains (grain)
GROUP BY ALL
