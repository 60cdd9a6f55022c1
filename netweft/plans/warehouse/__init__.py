"""Build and refresh all warehouse tables."""
