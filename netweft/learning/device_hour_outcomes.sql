-- The rows that the risk model scores, without the learned risk.
WITH severe AS MATERIALIZED $incident_scope
SELECT device_id, score_hour,
       CASE WHEN score_hour < '2024-03-31 12:00:00' THEN 'train'
            WHEN score_hour < '2024-04-01 12:00:00' THEN 'test'
            ELSE 'live'
       END AS split,
       if(split = 'live', NULL, EXISTS (
           FROM severe AS t
           WHERE t.device_id = h.device_id
             AND t.opened_ts >= h.score_hour AND t.opened_ts < h.score_hour + INTERVAL 1 HOUR
       )) AS had_incident
FROM (
    SELECT DISTINCT device_id, date_trunc('hour', metric_ts) + INTERVAL 1 HOUR AS score_hour
    FROM $monitored_polls SEMI JOIN devices USING (device_id)
) AS h
