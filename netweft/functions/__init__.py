"""Column expressions shared by every model, using only built-in Spark functions."""
