"""Column expressions over image rows."""
