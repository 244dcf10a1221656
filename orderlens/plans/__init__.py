"""Batch jobs over the marketplace tables, each a function from DataFrames to a DataFrame."""
