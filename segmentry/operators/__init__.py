"""Transformations from DataFrames to DataFrames or small models. Operators do not take file paths."""
