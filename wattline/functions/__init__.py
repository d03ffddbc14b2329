"""Column expressions: number parsing, clock conversion and number text."""
