"""Parquet and JDBC I/O for input tables and results."""
