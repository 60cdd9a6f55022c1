-- Each checked column is profiled once, and a check reads its failures off the profile.
WITH resolved AS $ci_resolved,
hourly AS $interface_metric_hourly,
performance AS $interface_performance_hourly,
dimension AS $dim_device,
correlation AS $incident_telemetry_correlation,
cells AS (
    SELECT 'ci_resolved' AS model, *
    FROM (SELECT COLUMNS(['incident_number', 'device_id', 'match_method']) FROM resolved)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (
        SELECT model, interface_id, metric_hour::VARCHAR AS metric_hour, device_id,
               peak_utilization_pct_out::VARCHAR AS peak_utilization_pct_out,
               interface_id || metric_hour AS "interface_id,metric_hour"
        FROM (
            SELECT 'interface_metric_hourly' AS model, * FROM hourly
            UNION ALL BY NAME SELECT 'interface_performance_hourly' AS model, * FROM performance
        )
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL
    SELECT 'dim_device', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dimension)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'incident_telemetry_correlation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM correlation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'time_spine_hourly', 'date_hour', date_hour::VARCHAR FROM $time_spine_hourly
),
profile AS (
    SELECT model, column_name, cell, count(*) AS n, TRY_CAST(cell AS DOUBLE) AS amount,
           cell IN (SELECT device_id FROM devices) AS is_device
    FROM cells GROUP BY model, column_name, cell
),
declared AS (
    SELECT model, column_name, check_name, highest
    FROM (VALUES
        (['ci_resolved', 'incident_telemetry_correlation'], 'incident_number',
         ['unique', 'not_null'], NULL),
        (['ci_resolved', 'incident_telemetry_correlation'], 'match_method',
         ['accepted_values'], NULL),
        (['ci_resolved', 'interface_performance_hourly', 'incident_telemetry_correlation'],
         'device_id', ['relationships'], NULL),
        (['interface_metric_hourly', 'interface_performance_hourly'], 'interface_id',
         ['not_null'], NULL),
        (['interface_metric_hourly', 'interface_performance_hourly'], 'metric_hour',
         ['not_null'], NULL),
        (['interface_metric_hourly', 'interface_performance_hourly'], 'peak_utilization_pct_out',
         ['accepted_range'], 100),
        (['interface_metric_hourly', 'interface_performance_hourly'], 'interface_id,metric_hour',
         ['unique_combination'], NULL),
        (['dim_device'], 'device_id', ['unique', 'not_null'], NULL),
        (['dim_device'], 'hostname', ['unique', 'not_null'], NULL),
        (['dim_device'], 'site_region', ['not_null'], NULL),
        (['dim_device'], 'monitored_interface_count', ['accepted_range'], NULL),
        (['incident_telemetry_correlation'], 'device_id', ['not_null'], NULL),
        (['incident_telemetry_correlation'], 'opened_ts', ['not_null'], NULL),
        (['incident_telemetry_correlation'], 'opened_during_change_window', ['not_null'], NULL),
        (['incident_telemetry_correlation'], 'peak_util_out_prior_window', ['accepted_range'], 100),
        (['incident_telemetry_correlation'], 'worst_severity_prior_window', ['accepted_range'], 7),
        (['time_spine_hourly'], 'date_hour', ['unique', 'not_null'], NULL)
    ) AS rules (models, column_name, kinds, highest),
    unnest(models) AS m (model), unnest(kinds) AS k (check_name)
)
SELECT model, column_name, check_name,
       coalesce(sum(CASE check_name
           WHEN 'not_null' THEN if(cell IS NULL, n, 0)
           WHEN 'relationships' THEN if(cell IS NOT NULL AND NOT is_device, n, 0)
           WHEN 'accepted_range' THEN if(amount < 0 OR amount > highest, n, 0)
           WHEN 'accepted_values' THEN
               (cell NOT IN ('exact', 'fqdn', 'asset_tag', 'embedded', 'description')
                AND (model, cell) <> ('ci_resolved', 'unresolved'))::INT
           ELSE (cell IS NOT NULL AND n > 1)::INT
       END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM declared LEFT JOIN profile USING (model, column_name)
GROUP BY model, column_name, check_name
