SELECT count(*) AS rows_total, count(peak_util_out_prior_window) AS with_telemetry,
       floor(1000 * with_telemetry / nullif(rows_total, 0) + 0.5) / 10 AS pct_with_telemetry
FROM $incident_telemetry_correlation
