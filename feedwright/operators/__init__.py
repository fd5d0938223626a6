"""Reusable DataFrame transforms: record validation and skew-tolerant joins, scans and graph operations."""
