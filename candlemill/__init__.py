"""Spark analytics for OHLCV (open, high, low, close, volume) market bars."""

__version__ = "0.1.0"
