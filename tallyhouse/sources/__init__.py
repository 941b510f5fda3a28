"""Schemas and I/O for input folders, CSV files, web pages and stored tables."""
