-- Each distinct item is resolved as if it were a ticket without a description.
WITH items AS (
    SELECT cmdb_ci_clean, count(incident_number) AS incident_count,
           count(change_number) AS change_count
    FROM (FROM $stage_incident UNION ALL BY NAME FROM $stage_change_request)
    WHERE cmdb_ci_clean <> ''
    GROUP BY ALL
),
as_tickets AS (
    (FROM incidents LIMIT 0)
    UNION ALL BY NAME
    SELECT cmdb_ci_clean AS incident_number, cmdb_ci_clean AS cmdb_ci FROM items
)
SELECT cmdb_ci_clean, device_id, match_method, incident_count, change_count
FROM items
JOIN (WITH incidents AS (FROM as_tickets) FROM $ci_resolved) ON incident_number = cmdb_ci_clean
