"""Relational, document and graph analytics as PySpark jobs."""

__version__ = "0.1.0"
