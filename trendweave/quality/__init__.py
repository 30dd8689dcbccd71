"""Data quality checks, check suites and the quality gate that enforces them."""
