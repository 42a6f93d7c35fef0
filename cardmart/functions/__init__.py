"""Column expressions: text cleaning, parsing and display formatting."""
