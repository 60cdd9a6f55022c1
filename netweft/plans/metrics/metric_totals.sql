SELECT *
FROM (SELECT count(DISTINCT device_id) AS device_count FROM devices),
     (
         SELECT max(peak_utilization_pct_out) AS peak_utilization,
                sum(total_errors)::BIGINT AS total_errors
         FROM $interface_performance_hourly
     ),
     (
         WITH grouped AS (SELECT {whole: true} AS keys, * FROM $incident_facts)
         SELECT * EXCLUDE (whole) FROM $incident_metrics_of_groups
     )
