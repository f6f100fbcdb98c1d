"""Spark SQL column expressions and helpers for applying them."""
