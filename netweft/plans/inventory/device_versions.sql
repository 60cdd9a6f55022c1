-- The history that the exports alone give.
SELECT * EXCLUDE (exported_ts), device_id || '@' || exported_ts AS version_id,
       exported_ts AS valid_from,
       lead(exported_ts) OVER (PARTITION BY device_id ORDER BY exported_ts) AS valid_to
FROM (
    SELECT * EXCLUDE (fqdn, model, install_date)
    FROM (SELECT DISTINCT * FROM device_exports)
    QUALIFY [lifecycle_state, owning_team, site_code] IS DISTINCT FROM
        lag([lifecycle_state, owning_team, site_code])
            OVER (PARTITION BY device_id ORDER BY exported_ts)
)
