"""Readers and writers for raw dumps, CSV and Parquet directories, versioned tables and scratch storage."""
