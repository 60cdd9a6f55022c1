WITH RECURSIVE tickets AS (
    SELECT *, ticket_type || ':' || ticket_key AS node
    FROM (
        SELECT 'incident' AS ticket_type, incident_number AS ticket_key FROM incidents
        UNION ALL SELECT 'change', change_number FROM change_requests
        UNION ALL SELECT 'issue', issue_key FROM issues
    )
),
links AS (
    FROM (
        SELECT 'incident:' || incident_number AS a, 'change:' || linked_change_number AS b
        FROM incidents
        UNION ALL SELECT 'issue:' || issue_key, 'incident:' || linked_incident_number FROM issues
        UNION ALL SELECT 'issue:' || issue_key, 'issue:' || epic_key FROM issues
    )
    WHERE b IN (SELECT node FROM tickets)
),
both_ways AS (FROM links UNION SELECT b, a FROM links),
reach (node, origin) AS (
    SELECT node, node FROM tickets
    UNION
    SELECT b, origin FROM reach JOIN both_ways ON a = node WHERE origin < b
)
SELECT ticket_type, ticket_key, cluster_id, count(*) OVER w AS cluster_size,
       count(*) FILTER (ticket_type = 'incident') OVER w AS cluster_incidents
FROM tickets
JOIN (SELECT node, min(origin) AS cluster_id FROM reach GROUP BY node) USING (node)
WINDOW w AS (PARTITION BY cluster_id)
