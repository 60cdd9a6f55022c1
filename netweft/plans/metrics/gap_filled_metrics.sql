WITH hours AS (
    SELECT date_hour, grain, date_trunc(grain, date_hour)::DATE AS period_start
    FROM $time_spine_hourly, (VALUES ('day'), ('week'), ('month')) AS grains (grain)
),
tickets AS (
    SELECT (grain, period_start, site_region) AS keys, count(*) AS n,
           sum(coalesce(minutes_to_resolve, 0)) / nullif(count(*) FILTER (NOT is_open), 0)
               AS mean_time_to_resolve,
           avg(opened_during_change_window::INT) AS pct_incidents_during_change_window
    FROM $incident_facts JOIN hours ON date_hour = date_trunc('hour', opened_ts)
    GROUP BY keys
),
links AS (
    SELECT (grain, period_start, site_region) AS keys,
           max(peak_utilization_pct_out) AS peak_utilization,
           sum(total_errors)::BIGINT AS total_errors
    FROM $interface_performance_hourly JOIN hours ON date_hour = metric_hour
    GROUP BY keys
)
SELECT grain, period_start, site_region, coalesce(n, 0) AS incident_count, mean_time_to_resolve,
       pct_incidents_during_change_window, peak_utilization, total_errors
FROM (
    SELECT *, (grain, period_start, site_region) AS keys
    FROM (SELECT DISTINCT grain, period_start FROM hours),
         (SELECT DISTINCT site_region FROM $dim_device)
)
LEFT JOIN tickets USING (keys)
LEFT JOIN links USING (keys)
