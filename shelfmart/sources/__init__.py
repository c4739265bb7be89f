"""Readers and writers: Parquet tables, round-trip-safe CSV, JDBC, legacy JSON."""
