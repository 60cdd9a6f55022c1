"""Staging layer: renames and cleans raw source columns, with one output row per input row."""
