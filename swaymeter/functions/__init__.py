"""Column expressions: lenient parsing, safe arithmetic, seeded shuffling and spectra."""
