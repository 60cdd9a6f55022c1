WITH grouped AS (
    SELECT {rolled_up: bits::INT,
            site_region: if(bits & 4 = 0, site_region, NULL),
            device_class: if(bits & 2 = 0, device_class, NULL),
            incident_severity: if(bits & 1 = 0, incident_severity, NULL)} AS keys, *
    FROM $incident_facts, range(8) AS subsets (bits)
    WHERE environment = 'prod'
)
FROM $incident_metrics_of_groups
