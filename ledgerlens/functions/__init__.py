"""Column expressions: text checks, time and number parsing, holding periods."""
