"""Column expressions for timestamps, decimals and surrogate keys."""
