"""Readers and writers for Parquet, CSV, JDBC and warehouse tables."""
