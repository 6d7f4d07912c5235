"""Transformations that take DataFrames or a warehouse, never a path, and return DataFrames."""
