"""Column expressions: dates, labels, flags and schema-driven transforms."""
