"""Models fitted with Spark ML on telemetry and tickets."""
