"""Feed quality checks for latency and for missing, late, duplicate or malformed data."""
