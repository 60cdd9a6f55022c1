WITH periods AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(metric_ts)), max(metric_ts),
                                  INTERVAL 5 MINUTE)) AS period
    FROM interface_polls
), answered AS (
    SELECT DISTINCT interface_id, time_bucket(INTERVAL 5 MINUTE, metric_ts) AS period, true AS ok
    FROM interface_polls WHERE poll_status = 'ok'
)
SELECT interface_id, period::DATE AS metric_date, device_id, count(ok) AS answered_periods,
       count(ok) / count(*) AS availability
FROM (FROM interfaces, periods WHERE is_monitored) LEFT JOIN answered USING (interface_id, period)
GROUP BY interface_id, metric_date, device_id
