SELECT *, count(*) AS n
FROM (
    SELECT 'stage_interface_metric' AS model, 'poll_status' AS column_name, poll_status AS bad_value
    FROM interface_polls WHERE poll_status NOT IN ('ok', 'timeout', 'partial')
    UNION ALL SELECT 'stage_incident', 'incident_severity', severity
    FROM incidents WHERE severity NOT IN ('S1', 'S2', 'S3', 'S4')
    UNION ALL SELECT 'stage_change_request', 'change_outcome', outcome
    FROM change_requests WHERE outcome NOT IN ('successful', 'backed_out', 'failed')
)
GROUP BY ALL
