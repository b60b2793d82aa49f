"""Column expressions: VIN parts, text n-grams, MurmurHash3, CSV field parsing."""
