"""Correlation of severe incidents with network activity at the time they opened."""
