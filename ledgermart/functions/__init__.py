"""Column expressions: calendar arithmetic, monetary measures and range-checked casts."""
