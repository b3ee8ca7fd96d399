"""Readers and writers for raw files, quoted TSV, databases, Parquet tables and scratch space."""
