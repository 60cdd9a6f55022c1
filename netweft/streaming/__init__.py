"""Structured Streaming implementations of the incremental models."""
