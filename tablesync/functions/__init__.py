"""Column expressions for timestamps, numbers, JSON paths, content identifiers and row hashes."""
