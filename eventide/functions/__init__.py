"""Column expressions: parsing of raw lines, time helpers, JSON payloads."""
