WITH RECURSIVE ends AS (
    SELECT DISTINCT device_id, circuit_id FROM interfaces SEMI JOIN devices USING (device_id)
),
reached (device_id, hops, core_device_id) USING KEY (device_id) AS (
    SELECT device_id, 0, device_id FROM devices WHERE device_class = 'core_router'
    UNION ALL
    SELECT far.device_id, min(r.hops) + 1, min(r.core_device_id)
    FROM reached AS r
    JOIN ends AS near ON near.device_id = r.device_id
    JOIN ends AS far ON far.circuit_id = near.circuit_id
    WHERE far.device_id NOT IN (SELECT device_id FROM recurring.reached)
    GROUP BY far.device_id
)
SELECT device_id, hops, core_device_id FROM devices LEFT JOIN reached USING (device_id)
