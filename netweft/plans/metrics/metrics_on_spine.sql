WITH performance AS $interface_performance_hourly,
dense AS (
    SELECT d.device_id, date_hour, count(p.interface_id) AS interfaces_reporting,
           max(p.peak_utilization_pct_out) AS peak_utilization,
           coalesce(sum(p.total_errors), 0)::BIGINT AS total_errors
    FROM (SELECT DISTINCT device_id FROM performance) AS d
    CROSS JOIN (
        FROM $time_spine_hourly
        WHERE date_hour >= (SELECT min(metric_hour) FROM performance)
          AND date_hour <= (SELECT max(metric_hour) FROM performance)
    )
    LEFT JOIN performance AS p ON p.device_id = d.device_id AND p.metric_hour = date_hour
    GROUP BY ALL
)
SELECT *, (sum(total_errors) OVER (PARTITION BY device_id ORDER BY date_hour
                                   RANGE INTERVAL 23 HOUR PRECEDING))::BIGINT AS errors_trailing_24h
FROM dense
