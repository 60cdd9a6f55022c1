WITH grouped AS (
    SELECT struct_pack(dimension_name, dimension_value) AS keys, *
    FROM (
        SELECT * REPLACE (opened_during_change_window::VARCHAR AS opened_during_change_window,
                          had_elevated_utilization::VARCHAR AS had_elevated_utilization)
        FROM $incident_facts
    )
    UNPIVOT INCLUDE NULLS (dimension_value FOR dimension_name IN (
        match_method, opened_during_change_window, incident_severity, assignment_group,
        had_elevated_utilization, site_region, site_code, device_class, vendor, owning_team,
        environment
    ))
)
FROM $incident_metrics_of_groups
