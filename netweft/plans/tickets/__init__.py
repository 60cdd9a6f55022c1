"""Ticket processing and analytics for incidents, changes and issues."""
