"""Entity resolution from free-text configuration items to devices."""
