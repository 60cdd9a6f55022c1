WITH stored AS $earlier_hourly_rollup,
recent AS (
    FROM $interface_metric_hourly
    WHERE metric_hour >= (
        SELECT coalesce(max(metric_hour) - INTERVAL 3 HOUR, '-infinity') FROM stored
    )
)
FROM recent UNION ALL FROM stored ANTI JOIN recent USING (interface_id, metric_hour)
