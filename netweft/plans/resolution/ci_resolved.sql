SELECT t.incident_number, t.opened_ts, t.cmdb_ci AS cmdb_ci_raw, winner.device_id,
       coalesce(winner.match_method, 'unresolved') AS match_method,
       winner.tier IS NOT NULL AS is_resolved
FROM incidents AS t
LEFT JOIN $match_candidates AS winner
    ON winner.incident_number = t.incident_number AND winner.candidate_rank = 1
