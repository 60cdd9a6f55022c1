-- The rollup as the earlier of the two replayed runs leaves it.
WITH arrived AS (FROM interface_polls WHERE received_ts < TIMESTAMP '2024-04-01 01:30:00')
FROM (WITH interface_polls AS (FROM arrived) FROM $interface_metric_hourly)
