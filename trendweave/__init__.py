"""Track a topic across forum posts, code repositories and cryptocurrency markets with PySpark."""

__version__ = "0.2.0"
