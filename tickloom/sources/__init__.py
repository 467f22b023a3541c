"""Data sources: batch and streaming readers for stored tables, and the live feed."""
