"""Cleaning, loading and analysis of outbound dialer call records on Apache Spark."""

__version__ = "0.1.0"
