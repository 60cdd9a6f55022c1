WITH tickets AS (
    SELECT *, (SELECT max(exported_ts) FROM device_exports WHERE exported_ts <= opened_ts)
                  AS inventory_ts
    FROM $stage_incident
),
past AS (
    SELECT device_id, exported_ts,
           lower(trim(hostname, ' ')) AS host, lower(trim(fqdn, ' ')) AS fqdn
    FROM device_exports
),
pairs AS (
    SELECT incident_number, device_id,
           CASE WHEN cmdb_ci_clean = host THEN 1
                WHEN cmdb_ci_clean = fqdn THEN 2
                WHEN nullif(regexp_extract(upper(cmdb_ci_raw), 'DEV-[0-9]+'), '') = device_id THEN 3
                WHEN host <> '' AND contains(cmdb_ci_clean, host) THEN 4
                WHEN host <> '' AND coalesce(cmdb_ci_clean, '') = ''
                     AND contains(lower(short_description), host) THEN 5
           END AS tier
    FROM tickets JOIN past ON exported_ts = inventory_ts
),
winners AS (
    SELECT incident_number, min({tier: tier, device_id: device_id}) AS best
    FROM pairs WHERE tier IS NOT NULL GROUP BY ALL
)
SELECT incident_number, inventory_ts, best.device_id AS device_id,
       coalesce(['exact', 'fqdn', 'asset_tag', 'embedded', 'description'][best.tier], 'unresolved')
           AS match_method,
       today.device_id AS current_device_id,
       best.device_id IS DISTINCT FROM today.device_id AS differs
FROM tickets
LEFT JOIN winners USING (incident_number)
JOIN $ci_resolved AS today USING (incident_number)
