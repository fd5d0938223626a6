"""Data quality audits for raw feeds and loaded tables."""
