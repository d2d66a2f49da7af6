"""Readers and writers for landing zone CSV and JSON files, the Parquet warehouse, CSV output and JDBC."""
