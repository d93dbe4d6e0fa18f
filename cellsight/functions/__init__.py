"""Column expressions: periods, numeric text, review text and hash-based draws."""
