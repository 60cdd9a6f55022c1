-- Every rule is tried on every pair of incident and device.
SELECT incident_number, device_id, tier, match_method,
       (row_number() OVER (PARTITION BY incident_number ORDER BY tier, device_id))::INT
           AS candidate_rank
FROM (
    SELECT incident_number, device_id,
           [ci = hostname,
            ci = fqdn,
            tag = device_id,
            hostname <> '' AND contains(ci, hostname),
            hostname <> '' AND contains(fallback, hostname)] AS hits
    FROM (
        SELECT incident_number, cmdb_ci_clean AS ci,
               nullif(regexp_extract(upper(cmdb_ci_raw), 'DEV-[0-9]+'), '') AS tag,
               if(coalesce(cmdb_ci_clean, '') = '', lower(short_description), NULL) AS fallback
        FROM $stage_incident
    ), $stage_device
    WHERE list_contains(hits, true)
)
JOIN (VALUES (1, 'exact'), (2, 'fqdn'), (3, 'asset_tag'), (4, 'embedded'), (5, 'description'))
    AS rules (tier, match_method) ON hits[tier]
