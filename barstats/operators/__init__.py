"""Batch operators: each takes and returns lazy DataFrames keyed by contract."""
