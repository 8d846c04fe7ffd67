"""Column expressions and small NumPy helpers that run on executors."""
