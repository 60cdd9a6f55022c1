WITH hours AS $stream_hourly_rollup FROM $performance_of_hours
