"""Wayhouse: a flight and hotel booking data warehouse on Apache Spark."""

__version__ = "0.2.0"
