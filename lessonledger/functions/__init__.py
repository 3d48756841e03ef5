"""Column expressions: dates, ids, names, paths and money."""
