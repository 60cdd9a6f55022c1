WITH early_polls AS (FROM interface_polls WHERE received_ts < TIMESTAMP '2024-04-01 12:00:00'),
early_devices AS (
    SELECT DISTINCT * EXCLUDE (exported_ts) FROM device_exports
    WHERE exported_ts = TIMESTAMP '2024-04-01 00:00:00'
),
edited_tickets AS (SELECT * EXCLUDE (last_update_id) FROM $incident_merge_upsert),
seen_first AS MATERIALIZED (
    WITH interface_polls AS (FROM early_polls), devices AS (FROM early_devices),
         run AS (SELECT TIMESTAMP '2024-04-01 12:00:00' AS as_of)
    FROM $model_keys
),
seen_second AS MATERIALIZED (
    WITH incidents AS (FROM edited_tickets), run AS (SELECT TIMESTAMP '2024-04-02' AS as_of)
    FROM $model_keys
),
written AS (
    SELECT 1 AS run_no, model, ts, false AS is_update FROM seen_first
    UNION ALL
    SELECT 2, model, later.ts,
           unnest(CASE
               WHEN model IN ('dim_device', 'time_spine_hourly') OR stored.id IS NULL THEN [false]
               WHEN model <> 'device_snapshot' THEN [true]
               WHEN later.state <> stored.state THEN [true, false]
           END)
    FROM seen_second AS later
    LEFT JOIN seen_first AS stored USING (model, id)
    LEFT JOIN (SELECT model, max(ts) AS mark FROM seen_first GROUP BY model) USING (model)
    WHERE CASE
        WHEN mark IS NULL THEN true
        WHEN model LIKE 'interface%' THEN later.ts >= mark - INTERVAL 3 HOUR
        WHEN model LIKE 'incident%' THEN later.ts > mark
        ELSE true
    END
)
SELECT runs.run_no, model,
       if(model LIKE 'incident%' AND runs.run_no IN (SELECT run_no FROM written WHERE model = 'gate'),
          'skipped', 'built') AS status,
       count(*) FILTER (written.run_no = runs.run_no AND NOT is_update) AS rows_inserted,
       count(*) FILTER (written.run_no = runs.run_no AND is_update) AS rows_updated,
       max(ts) FILTER (written.run_no <= runs.run_no) AS latest_ts
FROM (VALUES (1), (2)) AS runs (run_no)
CROSS JOIN (VALUES
    ('dim_device'), ('time_spine_hourly'), ('device_snapshot'), ('interface_metric_hourly'),
    ('interface_performance_hourly'), ('incident_telemetry_correlation')
) AS models (model)
LEFT JOIN written USING (model)
GROUP BY runs.run_no, model
