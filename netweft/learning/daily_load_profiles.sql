-- The interfaces that are clustered, with the profile that they are clustered by.
SELECT interface_id, mean_utilization, [pct / mean_utilization FOR pct IN means] AS profile
FROM (
    SELECT interface_id, avg(pct) AS mean_utilization, list(pct ORDER BY hour_of_day) AS means
    FROM (
        SELECT interface_id, hour(metric_ts) AS hour_of_day, avg(utilization_pct_out) AS pct
        FROM interface_polls GROUP BY ALL
    )
    GROUP BY ALL
    HAVING count(pct) = 24 AND mean_utilization > 0
)
