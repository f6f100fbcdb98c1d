"""Structured Streaming jobs. Each takes streaming DataFrames and a folder, and returns a job."""
