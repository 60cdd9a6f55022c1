"""Network-operations analytics on Spark, combining inventory, telemetry and ticket data."""
