"""Column expressions that clean and parse references, amounts, dates, JSON payloads and delimited records."""
