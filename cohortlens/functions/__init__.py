"""Column expressions: rates, lenient parsing, fixed-decimal formatting, array search."""
