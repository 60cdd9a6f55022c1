WITH hours AS (
    SELECT interface_id, avg_utilization_pct_out AS y, max(metric_hour) OVER () AS last_hour,
           date_diff('hour', last_hour, metric_hour) AS x
    FROM $interface_metric_hourly
)
SELECT interface_id, count(*) AS hours_used, regr_intercept(y, x) AS trend_now,
       last_hour + INTERVAL 24 HOUR AS forecast_hour,
       regr_intercept(y, x) + 24 * regr_slope(y, x) AS forecast_utilization
FROM hours
WHERE y IS NOT NULL
GROUP BY ALL
HAVING hours_used >= 24
