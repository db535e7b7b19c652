"""Column expressions for type conversion, tag parsing and vector arithmetic."""
