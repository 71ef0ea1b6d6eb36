"""Column expressions for timestamps, JSON fields, text, geospatial data and vectors."""
