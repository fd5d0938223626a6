"""Models that are trained on the loaded tables and score incoming records."""
