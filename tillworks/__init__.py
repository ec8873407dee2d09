"""Spark jobs for an online shop's sales and event analytics."""

__version__ = "0.1.0"
