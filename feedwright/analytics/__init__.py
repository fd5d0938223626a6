"""Reports on the loaded review, business and COVID tables."""
