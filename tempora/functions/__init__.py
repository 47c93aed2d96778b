"""Column expressions built from Spark's own functions: calendar, distance, kernels."""
