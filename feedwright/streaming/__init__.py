"""Structured Streaming jobs. Each takes streaming DataFrames and returns the running query."""
