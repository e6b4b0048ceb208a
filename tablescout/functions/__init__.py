"""Column expressions for text, JSON and vectors."""
