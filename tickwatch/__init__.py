"""Anomaly detection for stock and currency quotes with Apache Spark."""

__version__ = "0.1.0"
