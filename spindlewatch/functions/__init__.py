"""Column expressions: numbers, timestamps, features, alert rules and seeded random values."""
