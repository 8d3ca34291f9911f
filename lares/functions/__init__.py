"""Column expressions: recodes, bands, dates and strict aggregates."""
