"""Column expressions and small numeric helpers: odds, count distributions, parsing and name normalization."""
