"""Readers and writers for declared input tables, CSV files and tables stored in batches."""
