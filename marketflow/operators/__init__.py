"""Transformations on DataFrames and ordered series. Operators do not read or write tables."""
