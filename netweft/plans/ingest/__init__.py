"""Ingestion of landed CSV files into typed tables."""
