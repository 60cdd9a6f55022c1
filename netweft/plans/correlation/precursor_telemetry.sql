SELECT incident_number, interface_id, count(*) AS poll_count,
       count(*) FILTER (poll_status <> 'ok') AS failed_poll_count,
       avg(utilization_pct_out) AS avg_util_out, max(utilization_pct_out) AS peak_util_out,
       sum(errors)::BIGINT AS total_errors,
       (row_number() OVER (PARTITION BY incident_number
                           ORDER BY peak_util_out DESC NULLS LAST, interface_id))::INT
           AS interface_rank
FROM $prior_polls
GROUP BY incident_number, interface_id
