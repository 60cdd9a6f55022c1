-- The incident metrics of a relation `grouped`, which the enclosing statement defines. Each of its
-- rows is an incident, and `keys` holds the columns to group by.
SELECT unnest(keys), * EXCLUDE (keys),
       total_minutes_to_resolve / nullif(resolved_incident_count, 0) AS mean_time_to_resolve,
       incidents_during_change_window / incident_count AS pct_incidents_during_change_window
FROM (
    SELECT keys, count(*) AS incident_count, count(resolved_ts) AS resolved_incident_count,
           coalesce(sum(minutes_to_resolve), 0)::BIGINT AS total_minutes_to_resolve,
           count(overlapping_change_number) AS incidents_during_change_window
    FROM grouped
    GROUP BY keys
)
