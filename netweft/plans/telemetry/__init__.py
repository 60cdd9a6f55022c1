"""Interface polls and device health: rollups, capacity and availability."""
