-- The correlation of all tickets as the feed leaves them.
WITH merged AS $incident_merge_upsert
FROM (WITH incidents AS (FROM merged) FROM $incident_telemetry_correlation)
