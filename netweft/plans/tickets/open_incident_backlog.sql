WITH dated AS (FROM incidents WHERE opened_ts IS NOT NULL),
hours AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(opened_ts)), max(opened_ts),
                                  INTERVAL 1 HOUR)) AS date_hour
    FROM dated
)
SELECT assignment_group, date_hour, count(*) FILTER (is_open) AS open_count,
       count(*) FILTER (is_open AND severity IN ('S1', 'S2')) AS severe_open_count
FROM (
    SELECT *, opened_ts <= date_hour AND coalesce(resolved_ts > date_hour, true) AS is_open
    FROM dated, hours
)
GROUP BY ALL
