"""PySpark batch and streaming analytics for movie ratings and catalog data."""

__version__ = "0.1.0"
