WITH hours AS (FROM $interface_metric_hourly WHERE avg_utilization_pct_out IS NOT NULL)
SELECT *, (avg_utilization_pct_out - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT this.interface_id, this.metric_hour, this.avg_utilization_pct_out,
           count(*) AS baseline_hours, avg(past.avg_utilization_pct_out) AS baseline_mean,
           stddev_samp(past.avg_utilization_pct_out) AS baseline_stddev
    FROM hours AS this
    JOIN hours AS past
        ON past.interface_id = this.interface_id AND past.metric_hour < this.metric_hour
        AND past.metric_hour >= this.metric_hour - INTERVAL 24 HOUR
    GROUP BY ALL
)
WHERE baseline_hours >= 12 AND baseline_stddev > 0.001 AND z_score > 3
