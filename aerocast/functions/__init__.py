"""Column expressions shared by every job; all are built-in Spark functions."""
