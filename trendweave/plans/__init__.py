"""Batch job entry points for a scheduler. Each job orchestrates sources, operators and quality checks."""
