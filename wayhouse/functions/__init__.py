"""Column expressions: keys, dates and times, money, distances and names."""
