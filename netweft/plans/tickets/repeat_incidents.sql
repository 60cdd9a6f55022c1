WITH tickets AS (
    SELECT device_id, t.*, t.opened_ts < lag(t.opened_ts) OVER w + INTERVAL 24 HOUR AS continues
    FROM incidents AS t JOIN $ci_resolved USING (incident_number)
    WHERE is_resolved AND t.opened_ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY t.opened_ts)
)
SELECT device_id, start_ts, max(opened_ts) AS end_ts, count(*) AS incident_count,
       count(*) FILTER (severity IN ('S1', 'S2')) AS severe_count,
       count(*) FILTER (resolved_ts IS NULL) AS open_count
FROM (
    SELECT *, max(if(continues, NULL, opened_ts)) OVER (PARTITION BY device_id ORDER BY opened_ts)
                  AS start_ts
    FROM tickets
)
GROUP BY ALL
HAVING incident_count > 1
