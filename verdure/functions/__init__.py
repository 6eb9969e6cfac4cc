"""Column expressions: keys, dates, URLs, names, spectral indices, geometry."""
