SELECT * RENAME (tier AS site_tier, timezone AS site_timezone) FROM sites
