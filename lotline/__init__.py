"""Spark jobs that turn an assessment roll and an address feed into property imports."""

__version__ = "0.1.0"
