SELECT unnest(range(h - INTERVAL 5 YEAR, h + INTERVAL 30 DAY, INTERVAL 1 HOUR)) AS date_hour
FROM (SELECT time_bucket(INTERVAL 1 HOUR, max(metric_ts)) AS h FROM interface_polls)
