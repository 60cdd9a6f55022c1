"""Warehouse models and the batch jobs built on them, with one package per subject area."""
