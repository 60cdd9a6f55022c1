SELECT interface_id, metric_ts::DATE AS metric_date,
       coalesce(fault, if(place = 1, 'clean', 'superseded')) AS verdict,
       count(*) AS n, max(received_ts) AS last_received_ts
FROM (
    SELECT *, CASE WHEN utilization_pct_out NOT BETWEEN 0 AND 100 THEN 'bad_range'
                   WHEN poll_status NOT IN ('ok', 'timeout', 'partial') THEN 'bad_status'
              END AS fault,
           row_number() OVER (PARTITION BY interface_id, metric_ts, fault ORDER BY received_ts DESC)
               AS place
    FROM interface_polls
)
GROUP BY ALL
