"""Column expressions for numbers, wall-clock times, text and physical units."""
