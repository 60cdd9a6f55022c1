SELECT implementer_group, c.change_type, risk AS change_risk,
       count(DISTINCT change_number) AS change_count,
       count(DISTINCT change_number) FILTER (outcome IN ('failed', 'backed_out'))
           AS unsuccessful_count,
       count(DISTINCT change_number) FILTER (actual_end_ts > planned_end_ts) AS overrun_count,
       count(DISTINCT change_number) FILTER (incident_number IS NOT NULL) AS with_incident_count,
       count(DISTINCT incident_number) AS incident_count,
       with_incident_count / change_count AS incident_rate
FROM change_requests AS c
LEFT JOIN $change_window_matches USING (change_number)
GROUP BY implementer_group, c.change_type, risk
