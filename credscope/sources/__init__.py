"""Readers for the base tables, lookups and the drop folder of capture files."""
