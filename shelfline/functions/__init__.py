"""Column expressions used across the jobs. All are built-in Spark expressions (no Python per row)."""
