"""Column expressions: text, dates, numbers, arrays."""
