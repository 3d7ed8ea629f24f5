"""Operators that transform DataFrames or fit models on them, independent of table names and output paths."""
