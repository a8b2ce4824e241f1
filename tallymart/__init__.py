"""Build a documented data warehouse from raw, messy extracts with PySpark."""

__version__ = "0.1.0"
