"""Readers and writers for CSV folders, binary objects, Parquet tables and scratch space."""
