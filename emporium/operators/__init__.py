"""Transformations from DataFrames to lazy DataFrames: cleaning, checks, joins, indicators."""
