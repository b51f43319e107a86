"""Column expressions for parsing, normalising and validating raw text."""
