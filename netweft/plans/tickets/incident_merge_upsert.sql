SELECT DISTINCT ON (incident_number) *
FROM (
    FROM incidents
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_ts) RENAME (update_id AS last_update_id) FROM incident_updates
)
ORDER BY incident_number, last_update_id DESC NULLS LAST
