"""Declarative data quality checks, source freshness and quarantine."""
