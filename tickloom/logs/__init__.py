"""Ingestion and analysis of collector service logs."""
