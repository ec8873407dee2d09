"""Column expressions: numbers, dates, text, identifiers and CSV fields."""
