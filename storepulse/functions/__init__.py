"""Column expressions shared by the jobs, built from Spark's own functions."""
