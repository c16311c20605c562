"""Column expressions for text, numbers, dates, coordinates and geometries."""
