"""Readers and writers for input tables, CSV price files, Parquet datasets and scratch storage."""
