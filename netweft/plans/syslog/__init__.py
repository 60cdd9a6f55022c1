"""Syslog analysis: burst detection, log volumes and message templates."""
