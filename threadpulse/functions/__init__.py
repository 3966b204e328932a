"""Column expressions: UTC day, exact percentages, CSV field parsing, seeded randomness."""
