"""Ingest delivered CSV files into raw tables, and analyze the source files directly."""
