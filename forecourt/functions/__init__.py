"""Column expressions for parsing, titles, money and deterministic random values."""
