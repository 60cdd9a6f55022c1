SELECT t.incident_number, t.device_id, t.opened_ts,
       v.valid_from, v.owning_team, v.site_code, v.lifecycle_state,
       if(v.valid_from IS NULL, NULL, v.owning_team IS DISTINCT FROM d.owning_team)
           AS team_changed_since
FROM $ci_resolved AS t
JOIN devices AS d ON d.device_id = t.device_id
LEFT JOIN $device_snapshot AS v
    ON v.device_id = t.device_id AND v.valid_from <= t.opened_ts
    AND t.opened_ts < coalesce(v.valid_to, 'infinity')
