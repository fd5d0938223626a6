"""Sinks that append to, overwrite or upsert into catalog tables."""
