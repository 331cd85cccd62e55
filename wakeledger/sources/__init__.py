"""Readers and writers for Parquet, CSV, JDBC, archives, markers and logs."""
