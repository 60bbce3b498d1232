"""Column expressions that operate on a single value or row."""
