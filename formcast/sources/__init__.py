"""Readers and writers for input tables, HTML pages, CSV files and published tables."""
