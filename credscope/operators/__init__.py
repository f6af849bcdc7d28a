"""Relational operators: each takes and returns DataFrames and only builds a plan."""
