"""Business metrics, defined once and sliced by any dimension and time grain."""
