"""Column expressions for text, time and wire formats."""
