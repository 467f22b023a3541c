"""Maintenance of the event store and the curated trade and quote tables."""
