"""Batch jobs that load, repair and maintain tables."""
