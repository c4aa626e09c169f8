"""Readers and writers for input tables, CSV extracts, result files and stored tables."""
