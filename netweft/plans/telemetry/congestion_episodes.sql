WITH readings AS (
    SELECT interface_id, device_id, metric_ts, max(utilization_pct_out) AS pct
    FROM $monitored_polls
    WHERE utilization_pct_out IS NOT NULL
    GROUP BY ALL
),
linked AS (
    SELECT *, lag(pct) OVER w >= 80 AND metric_ts < lag(metric_ts) OVER w + INTERVAL 10 MINUTE
                  AS continues
    FROM readings
    WINDOW w AS (PARTITION BY interface_id ORDER BY metric_ts)
),
episodes AS (
    SELECT interface_id, start_ts, max(metric_ts) AS end_ts, device_id, count(*) AS reading_count,
           max(pct) AS peak_utilization
    FROM (
        SELECT *, max(if(continues, NULL, metric_ts))
                      OVER (PARTITION BY interface_id ORDER BY metric_ts) AS start_ts
        FROM linked WHERE pct >= 80
    )
    GROUP BY ALL
),
severe AS MATERIALIZED $incident_scope
SELECT *, EXISTS (
           FROM severe AS t
           WHERE t.device_id = e.device_id
             AND t.opened_ts > e.start_ts AND t.opened_ts <= e.end_ts + INTERVAL 1 HOUR
       ) AS followed_by_incident
FROM episodes AS e
