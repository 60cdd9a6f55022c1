WITH hours AS $interface_metric_hourly FROM $performance_of_hours
