"""Batch analyses. Each takes DataFrames and returns a DataFrame; ``jobs`` handles publishing."""
