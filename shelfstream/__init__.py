"""Catalogue, stock and circulation analytics for multi-branch libraries, on Apache Spark."""

__version__ = "0.1.0"
