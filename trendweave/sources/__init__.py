"""Readers and writers for landed responses, CSV files, the warehouse, databases and reports."""
