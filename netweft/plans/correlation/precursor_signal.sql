SELECT had_elevated_utilization, count(*) AS incidents,
       round(avg(avg_util_out_prior_window), 1) AS avg_util,
       round(avg(errors_prior_window)) AS avg_errors
FROM $incident_telemetry_correlation
WHERE had_elevated_utilization IS NOT NULL
GROUP BY ALL
