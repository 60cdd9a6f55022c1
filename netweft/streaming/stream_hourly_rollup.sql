WITH timely AS (FROM interface_polls WHERE received_ts <= metric_ts + INTERVAL 3 HOUR)
FROM (WITH interface_polls AS (FROM timely) FROM $interface_metric_hourly)
