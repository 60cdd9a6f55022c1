WITH grouped AS (
    SELECT struct_pack(grain, period_start := date_trunc(grain, opened_ts)::DATE, site_region)
               AS keys, *
    FROM $incident_facts,
         (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) AS grains (grain)
)
FROM $incident_metrics_of_groups
