"""Spark jobs and analytics for a merchant fleet's operating reports."""

__version__ = "0.1.0"
