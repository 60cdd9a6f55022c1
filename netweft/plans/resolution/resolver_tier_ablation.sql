WITH candidates AS $match_candidates,
variants (left_out) AS (
    VALUES ('none'), ('exact'), ('fqdn'), ('asset_tag'), ('embedded'), ('description')
),
picks AS (
    SELECT left_out, incident_number, arg_min(device_id, candidate_rank) AS device_id
    FROM variants JOIN candidates ON match_method <> left_out
    GROUP BY ALL
),
counts AS (
    SELECT v.left_out, (SELECT count(*) FROM incidents) AS incidents,
           count(pick.device_id) AS resolved,
           count(*) FILTER (pick.device_id <> usual.device_id) AS reassigned
    FROM variants AS v
    LEFT JOIN picks AS pick ON pick.left_out = v.left_out
    LEFT JOIN picks AS usual
        ON usual.left_out = 'none' AND usual.incident_number = pick.incident_number
    GROUP BY v.left_out
)
SELECT *, if(incidents = 0, 0, resolved / incidents) AS resolution_rate,
       resolution_rate >= 0.8 AS passes_gate
FROM counts
