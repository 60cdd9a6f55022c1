SELECT interface_id, metric_ts, metric_ts::DATE AS metric_date,
       * EXCLUDE (interface_id, metric_ts, received_ts),
       poll_status = 'ok' AS is_successful_poll
FROM interface_polls
